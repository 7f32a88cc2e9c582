-- uses: timely_forms, timely_attempts
SELECT form_id, f.uid, f.ts + INTERVAL 1 HOUR AS due_at, if(count(payment_id) > 0, 'failed', 'abandoned') AS outcome
FROM timely_forms f
LEFT JOIN timely_attempts p ON p.uid = f.uid AND p.ts BETWEEN f.ts AND f.ts + INTERVAL 1 HOUR
WHERE valid AND f.uid <> ''
GROUP BY form_id, f.uid, f.ts
HAVING count(*) FILTER (status = 'accepted') = 0
