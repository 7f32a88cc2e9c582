-- What customers are segmented by.
-- uses: booking_history
WITH rooms AS (
    SELECT choice, room_price[2:]::DECIMAL(10, 2) AS list_price
    FROM menu_entries
    WHERE kind = 'room' AND regexp_full_match(room_price, '\$[0-9]{1,8}(\.[0-9]{1,2})?')
), companions AS (
    SELECT DISTINCT seq, concat(*COLUMNS(* EXCLUDE seq)) <> '' AS as_pair
    FROM (SELECT seq, unnest(patch.passenger_two) FROM profile_writes)
)
SELECT
    uid, count(*) AS bookings,
    avg(paid::INTEGER) AS paid_share, avg(as_pair::INTEGER) AS pair_share, avg(list_price) AS mean_price
FROM booking_history
JOIN companions USING (seq)
JOIN rooms ON choice = replace(room_type, '%20', ' ')
GROUP BY uid
