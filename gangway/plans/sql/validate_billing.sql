-- Characters beyond the basic plane count twice towards a length.
-- uses: well_formed_emails
SELECT address_id, uid, reasons = '' AS valid, reasons
FROM (
    SELECT DISTINCT address_id, uid, concat_ws(',',
        if(length(regexp_replace(city, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 20, 'long_city', NULL),
        if(length(regexp_replace(email, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 40, 'long_email', NULL),
        if(length(regexp_replace(street, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 45, 'long_street', NULL),
        if(email <> '' AND email NOT IN (FROM well_formed_emails), 'malformed_email', NULL),
        if(NOT regexp_full_match(zip, '[0-9]{0,5}'), 'malformed_zip', NULL),
        if(city <> '', NULL, 'missing_city'),
        if(email <> '', NULL, 'missing_email'),
        if(street <> '', NULL, 'missing_street'),
        if(zip <> '', NULL, 'missing_zip')
    ) AS reasons
    FROM billing_addresses
)
