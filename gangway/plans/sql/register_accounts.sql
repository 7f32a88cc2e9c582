-- uses: well_formed_emails
SELECT
    signup_id, uid, email, first_name, last_name,
    CASE
        WHEN NOT well_formed THEN 'malformed_email'
        WHEN signup_id > min(signup_id) OVER (PARTITION BY well_formed, lower(email)) THEN 'email_taken'
        WHEN lower(email) IN (SELECT lower(email) FROM accounts WHERE strlen(email) = length(email))
            THEN 'email_taken'
        ELSE 'created'
    END AS status
FROM (SELECT DISTINCT *, coalesce(email IN (FROM well_formed_emails), false) AS well_formed FROM signups)
