-- uses: dumped_documents
SELECT
    shard_id, uid, status,
    first_name, last_name, email, destination, start_date, end_date, room_type, room_price,
    passenger_one.first_name AS p1_first_name, passenger_one.last_name AS p1_last_name,
    passenger_one.dob AS p1_dob, passenger_one.city AS p1_city, passenger_one.state AS p1_state,
    passenger_one.zip AS p1_zip, passenger_one.email AS p1_email,
    passenger_one.phone_number AS p1_phone_number, passenger_two.first_name AS p2_first_name,
    passenger_two.last_name AS p2_last_name, passenger_two.dob AS p2_dob,
    passenger_two.city AS p2_city, passenger_two.state AS p2_state, passenger_two.zip AS p2_zip,
    passenger_two.email AS p2_email, passenger_two.phone_number AS p2_phone_number,
    card_info.owner AS card_owner, card_info.brand AS card_brand, card_info.last4 AS card_last4,
    card_info.expiration_month AS card_expiration_month,
    card_info.expiration_year AS card_expiration_year, confirmation_number
FROM (SELECT shard_id, uid, status, patch.* FROM dumped_documents)
