-- uses: nested_profiles
SELECT *, (SELECT count(*) FROM nested_profiles p WHERE p.confirmation_number = c.confirmation_number) AS current_holders
FROM (
    SELECT patch.confirmation_number, count(DISTINCT uid) AS accounts, count(*) AS issues, arg_min(uid, seq) AS first_uid
    FROM live_writes
    WHERE patch.confirmation_number IS NOT NULL
    GROUP BY ALL
) c
WHERE accounts > 1
