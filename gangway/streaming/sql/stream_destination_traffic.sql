-- uses: destination_views
SELECT
    time_bucket(INTERVAL 15 MINUTES, ts, 'UTC') - to_minutes(minutes_back) AS window_start,
    destination, count(*) AS views, count(DISTINCT client_id) AS viewers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM destination_views)
WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 600000000
GROUP BY ALL
