-- uses: gate_requests, nested_profiles
WITH picked AS (
    SELECT uid, count(*) AS picks, last(destination ORDER BY r.ts, request_id) AS pick
    FROM parsed_requests r
    JOIN gate_requests USING (request_id)
    WHERE r.page = 'dates.html' AND destination IS NOT NULL AND uid IS NOT NULL
    GROUP BY uid
)
SELECT
    uid,
    CASE WHEN last_seq IS NULL THEN 'unknown_profile' WHEN pick IS NULL THEN 'untouched' ELSE 'updated' END AS status,
    coalesce(picks, 0) AS picks,
    p.destination AS old_destination,
    if(status = 'updated', pick, p.destination) AS destination
FROM nested_profiles p
FULL JOIN picked USING (uid)
