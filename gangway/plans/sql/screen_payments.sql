-- uses: checked_attempts
SELECT payment_id, uid, ts, status, owner, brand, last4, expiration_month, expiration_year
FROM checked_attempts
