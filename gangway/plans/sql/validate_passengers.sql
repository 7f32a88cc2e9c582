-- uses: well_formed_emails
SELECT form_id, uid, reasons = '' AS valid, reasons
FROM (
    SELECT DISTINCT form_id, uid, concat_ws(',',
        if(p1_email <> '' AND p1_email NOT IN (FROM well_formed_emails), 'malformed_p1_email', NULL),
        if(p2_email <> '' AND p2_email NOT IN (FROM well_formed_emails), 'malformed_p2_email', NULL),
        if(p1_city <> '', NULL, 'missing_p1_city'),
        if(p1_dob <> '', NULL, 'missing_p1_dob'),
        if(p1_email <> '', NULL, 'missing_p1_email'),
        if(p1_first_name <> '', NULL, 'missing_p1_first_name'),
        if(p1_last_name <> '', NULL, 'missing_p1_last_name'),
        if(p1_phone_number <> '', NULL, 'missing_p1_phone_number'),
        if(p1_state <> '', NULL, 'missing_p1_state'),
        if(p1_zip <> '', NULL, 'missing_p1_zip')
    ) AS reasons
    FROM passenger_forms
)
