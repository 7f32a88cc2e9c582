-- uses: checkout_log
-- Each customer's selection after each write of the checkout, and the write that supplied its room.
SELECT
    uid, ts, stage, id, seq,
    last_value(patch.destination IGNORE NULLS) OVER so_far AS destination,
    last_value(patch.start_date IGNORE NULLS) OVER so_far AS start_date,
    last_value(patch.end_date IGNORE NULLS) OVER so_far AS end_date,
    last_value(patch.room_type IGNORE NULLS) OVER so_far AS room_type,
    last_value(patch.room_price IGNORE NULLS) OVER so_far AS room_price,
    last_value(if(patch.room_type IS NULL, NULL, struct_pack(stage, id)) IGNORE NULLS) OVER so_far AS booking
FROM (SELECT *, count(*) FILTER (op = 'set') OVER (PARTITION BY uid ORDER BY seq) AS resets FROM checkout_log)
WINDOW so_far AS (PARTITION BY uid, resets ORDER BY seq)
