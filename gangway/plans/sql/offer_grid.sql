SELECT d.choice AS destination, s.choice AS start_date, r.choice AS room_type, d.label, d.port, s.end_date, r.room_price
FROM menu_entries d, menu_entries s, menu_entries r
WHERE d.kind = 'destination' AND s.kind = 'sailing' AND r.kind = 'room'
