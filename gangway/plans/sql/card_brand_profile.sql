-- uses: checked_attempts
SELECT brand, number_valid, count(*) AS attempts, count(DISTINCT nullif(uid, '')) AS users
FROM checked_attempts
GROUP BY ALL
