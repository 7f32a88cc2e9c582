WITH events AS (
    SELECT *, count(*) FILTER (action <> 'sign_in_failed') OVER w AS streak, lead(action, 1, '') OVER w AS next_action
    FROM (SELECT DISTINCT * FROM auth_events)
    WINDOW w AS (PARTITION BY client_id ORDER BY ts, auth_id)
)
SELECT
    first(auth_id ORDER BY ts, auth_id) AS first_auth_id,
    client_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures,
    count(DISTINCT nullif(uid, '')) AS accounts,
    bool_or(next_action = 'sign_in') AS got_in
FROM events
WHERE action = 'sign_in_failed'
GROUP BY client_id, streak
HAVING failures >= 3
