-- uses: screen_payments
WITH flagged AS (
    SELECT *, lag(status) OVER w = 'accepted' OR ts >= lag(ts) OVER w + INTERVAL 30 MINUTES AS starts
    FROM screen_payments
    WHERE uid <> ''
    WINDOW w AS (PARTITION BY uid ORDER BY ts, payment_id)
)
SELECT
    first(payment_id ORDER BY ts, payment_id) AS first_payment_id,
    uid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS attempts,
    first(status ORDER BY ts, payment_id) AS first_status,
    last(status ORDER BY ts, payment_id) AS last_status
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY uid ORDER BY ts, payment_id) AS run FROM flagged)
GROUP BY uid, run
