-- uses: timely_attempts
SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour_start, status, brand, count(*) AS attempts
FROM timely_attempts
GROUP BY ALL
