-- Each child of each line of the dump, with its status and, if it is loaded, its profile as a patch.
WITH trees AS (
    SELECT shard_id, try_cast(line AS JSON) -> '$.Users' AS users FROM profile_exports
), children AS (
    SELECT shard_id, key AS uid, value AS doc, type = 'OBJECT' AND key <> '' AS is_document
    FROM (SELECT * FROM trees WHERE json_type(users) = 'OBJECT'), json_each(users)
), judged AS (
    SELECT
        *,
        CASE
            WHEN NOT is_document THEN 'not_a_document'
            WHEN shard_id < max(shard_id) FILTER (is_document) OVER (PARTITION BY uid) THEN 'superseded'
            ELSE 'loaded'
        END AS status,
        regexp_replace(doc ->> '$.cardInfo.cardNumber', '[ -]', '', 'g') AS number
    FROM children
)
SELECT
    shard_id, uid, status,
    CASE WHEN status = 'loaded' THEN struct_pack(
        first_name := doc ->> '$.firstName',
        last_name := doc ->> '$.lastName',
        passenger_one := CASE WHEN json_type(doc, '$.passengerOne') = 'OBJECT' THEN struct_pack(
            first_name := doc ->> '$.passengerOne.firstName',
            last_name := doc ->> '$.passengerOne.lastName',
            dob := doc ->> '$.passengerOne.DOB',
            city := doc ->> '$.passengerOne.city',
            state := doc ->> '$.passengerOne.state',
            zip := doc ->> '$.passengerOne.Zip',
            email := doc ->> '$.passengerOne.email',
            phone_number := doc ->> '$.passengerOne.phoneNumber'
        ) END,
        passenger_two := CASE WHEN json_type(doc, '$.passengerTwo') = 'OBJECT' THEN struct_pack(
            first_name := doc ->> '$.passengerTwo.firstName',
            last_name := doc ->> '$.passengerTwo.lastName',
            dob := doc ->> '$.passengerTwo.DOB',
            city := doc ->> '$.passengerTwo.city',
            state := doc ->> '$.passengerTwo.state',
            zip := doc ->> '$.passengerTwo.Zip',
            email := doc ->> '$.passengerTwo.email',
            phone_number := doc ->> '$.passengerTwo.phoneNumber'
        ) END,
        destination := doc ->> '$.destination',
        start_date := doc ->> '$.startDate',
        end_date := doc ->> '$.endDate',
        room_type := doc ->> '$.roomType',
        room_price := doc ->> '$.roomPrice',
        email := doc ->> '$.email',
        card_info := CASE WHEN json_type(doc, '$.cardInfo') = 'OBJECT' THEN struct_pack(
            owner := doc ->> '$.cardInfo.owner',
            brand := CASE
                WHEN number IS NULL THEN doc ->> '$.cardInfo.brand'
                WHEN number LIKE '4%' THEN 'visa'
                WHEN number[:2] IN ('34', '37') THEN 'amex'
                WHEN regexp_matches(number, '^5[1-5]')
                    OR regexp_extract(number, '^[0-9]{4}') BETWEEN '2221' AND '2720' THEN 'mastercard'
                ELSE 'other'
            END,
            last4 := CASE
                WHEN number IS NULL THEN doc ->> '$.cardInfo.last4'
                WHEN regexp_full_match(number, '[0-9]{4,}') THEN right(number, 4)
            END,
            expiration_month := doc ->> '$.cardInfo.expirationMonth',
            expiration_year := doc ->> '$.cardInfo.expirationYear'
        ) END,
        confirmation_number := try_cast(doc ->> '$.confirmationNumber' AS INTEGER)
    ) END AS patch
FROM judged
UNION ALL
SELECT shard_id, NULL, 'malformed_line', NULL FROM trees WHERE json_type(users) IS DISTINCT FROM 'OBJECT'
