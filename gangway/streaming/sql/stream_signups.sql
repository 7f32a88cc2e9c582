-- uses: well_formed_emails
SELECT
    signup_id, uid, ts, received_at, email, first_name, last_name,
    CASE
        WHEN NOT well_formed THEN 'malformed_email'
        WHEN row_number() OVER (PARTITION BY well_formed, lower(email) ORDER BY received_at, signup_id) > 1
            THEN 'email_taken'
        WHEN lower(email) IN (SELECT lower(email) FROM accounts WHERE strlen(email) = length(email))
            THEN 'email_taken'
        ELSE 'created'
    END AS status
FROM (
    SELECT *, coalesce(email IN (FROM well_formed_emails), false) AS well_formed
    FROM signup_deliveries
    QUALIFY row_number() OVER (PARTITION BY signup_id ORDER BY received_at) = 1
)
