WITH flagged AS (
    SELECT *, ts >= lag(ts) OVER (PARTITION BY client_id ORDER BY ts, request_id) + INTERVAL 250 MILLISECONDS AS starts
    FROM (SELECT DISTINCT * FROM page_requests WHERE client_id IS NOT NULL)
)
SELECT
    first(request_id ORDER BY ts, request_id) AS first_request_id, client_id, min(ts) AS first_ts,
    last(request_id ORDER BY ts, request_id) AS last_request_id, max(ts) AS last_ts, count(*) AS requests
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_id ORDER BY ts, request_id) AS burst FROM flagged)
GROUP BY client_id, burst
