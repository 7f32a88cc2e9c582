WITH changes AS (
    SELECT * FROM auth_events
    WHERE action IN ('sign_in', 'sign_out')
    QUALIFY action <> lag(action, 1, 'sign_out') OVER (PARTITION BY client_id ORDER BY ts, auth_id)
)
SELECT auth_id, client_id, uid, ts AS started_at, lead(ts) OVER (PARTITION BY client_id ORDER BY ts, auth_id) AS ended_at
FROM changes
QUALIFY action = 'sign_in'
