-- uses: live_writes
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT uid, date_trunc('month', timezone('UTC', created_at))::DATE AS cohort FROM accounts)
)
SELECT
    cohort,
    date_diff('month', cohort, timezone('UTC', ts)::DATE)::INTEGER AS months_after,
    cohort_size,
    count(DISTINCT uid) AS bookers,
    count(*) AS bookings,
    count(DISTINCT uid) / cohort_size AS share
FROM members
JOIN live_writes USING (uid)
WHERE patch.room_type IS NOT NULL AND months_after >= 0
GROUP BY cohort, months_after, cohort_size
