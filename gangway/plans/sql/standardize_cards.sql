-- uses: checked_attempts
SELECT
    payment_id, uid, ts, owner, brand, last4,
    CASE
        WHEN last4 IS NULL THEN NULL
        WHEN brand = 'amex' THEN concat_ws(' ', masked[:4], nullif(masked[5:10], ''), nullif(masked[11:], ''))
        ELSE array_to_string(regexp_extract_all(masked, '.{1,4}'), ' ')
    END AS display,
    expiration_month, expiration_year
FROM (SELECT *, repeat('*', length(number) - 4) || last4 AS masked FROM checked_attempts)
