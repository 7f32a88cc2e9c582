-- uses: screen_payments, validate_billing
SELECT
    payment_id, p.uid, p.ts, address_id,
    CASE valid WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'missing' END AS status,
    reasons
FROM screen_payments p
LEFT JOIN billing_addresses a ON a.uid = p.uid AND a.ts BETWEEN p.ts - INTERVAL 24 HOURS AND p.ts
LEFT JOIN validate_billing USING (address_id)
WHERE p.status = 'accepted' AND p.uid <> ''
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY a.ts DESC, address_id DESC) = 1
