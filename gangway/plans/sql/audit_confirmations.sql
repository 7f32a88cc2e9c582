-- uses: assign_confirmations, gate_requests, screen_payments
SELECT *, payment_id IS NOT NULL AS paid
FROM (
    SELECT
        request_id, c.uid, c.ts,
        CASE WHEN NOT signed_in THEN 'none' WHEN g.uid = c.uid THEN 'own' ELSE 'other' END AS login,
        (
            SELECT last(payment_id ORDER BY p.ts, payment_id) FROM screen_payments p
            WHERE p.uid = c.uid AND p.status = 'accepted' AND p.ts BETWEEN c.ts - INTERVAL 30 MINUTES AND c.ts
        ) AS payment_id
    FROM assign_confirmations c
    JOIN gate_requests g USING (request_id)
    WHERE status = 'issued'
)
