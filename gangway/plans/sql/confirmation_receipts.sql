WITH epochs AS (
    SELECT *, count(*) FILTER (op = 'set') OVER (PARTITION BY uid ORDER BY seq) AS epoch
    FROM (SELECT DISTINCT * FROM profile_writes WHERE uid <> '')
)
SELECT
    seq, uid, ts, patch.confirmation_number,
    arg_max(patch.destination, seq) OVER so_far AS destination,
    arg_max(patch.start_date, seq) OVER so_far AS start_date,
    arg_max(patch.end_date, seq) OVER so_far AS end_date,
    arg_max(patch.room_type, seq) OVER so_far AS room_type,
    arg_max(patch.room_price, seq) OVER so_far AS room_price,
    (arg_max(patch.card_info, seq) OVER so_far).brand AS card_brand,
    (arg_max(patch.card_info, seq) OVER so_far).last4 AS card_last4
FROM epochs
WINDOW so_far AS (PARTITION BY uid, epoch ORDER BY seq)
QUALIFY patch.confirmation_number IS NOT NULL
