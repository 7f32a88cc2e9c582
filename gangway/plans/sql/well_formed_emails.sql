-- The texts in the forms' email fields that the HTML standard accepts.
SELECT email
FROM (
    SELECT email FROM signups
    UNION SELECT email FROM signup_deliveries
    UNION SELECT email FROM billing_addresses
    UNION SELECT unnest([p1_email, p2_email]) FROM passenger_forms
)
WHERE regexp_full_match(
    email,
    '[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?'
        || '(\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)*'
)
