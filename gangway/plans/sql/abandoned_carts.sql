-- uses: validate_passengers, screen_payments
SELECT
    form_id, f.uid, f.ts,
    CASE bool_or(status = 'accepted') WHEN true THEN 'paid' WHEN false THEN 'failed' ELSE 'abandoned' END AS outcome,
    first(payment_id ORDER BY p.ts, payment_id) FILTER (status = 'accepted') AS payment_id,
    min(p.ts) FILTER (status = 'accepted') AS paid_at
FROM passenger_forms f
JOIN validate_passengers USING (form_id)
LEFT JOIN screen_payments p ON p.uid = f.uid AND p.ts BETWEEN f.ts AND f.ts + INTERVAL 1 HOUR
WHERE valid AND f.uid <> ''
GROUP BY form_id, f.uid, f.ts
