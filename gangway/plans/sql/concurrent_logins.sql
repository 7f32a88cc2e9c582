-- uses: auth_sessions
WITH changes AS (
    SELECT started_at AS ts, 1 AS change FROM auth_sessions
    UNION ALL
    SELECT ended_at, -1 FROM auth_sessions WHERE ended_at IS NOT NULL
), instants AS (
    SELECT * FROM changes
    UNION ALL
    SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC'), 0 FROM changes
)
SELECT
    time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour_start,
    count(*) FILTER (change = 1) AS opened,
    count(*) FILTER (change = -1) AS closed,
    max(level)::BIGINT AS peak
FROM (SELECT *, sum(change) OVER (ORDER BY ts) AS level FROM instants)
GROUP BY hour_start
