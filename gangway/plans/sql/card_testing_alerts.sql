-- uses: checked_attempts
WITH tried AS (SELECT * FROM checked_attempts WHERE uid <> '' AND number <> '')
SELECT a.payment_id, uid, a.ts, count(*) AS attempts, count(DISTINCT b.number) AS cards
FROM tried a
JOIN tried b USING (uid)
WHERE b.ts > a.ts - INTERVAL 10 MINUTES AND b.ts <= a.ts
GROUP BY ALL
HAVING cards >= 5
