SELECT DISTINCT
    signup_id, sha256('profile:' || signup_id) AS record_id, first_name, last_name, email,
    '' AS destination, '' AS suite, '' AS date, '' AS confirmation_num
FROM signups
