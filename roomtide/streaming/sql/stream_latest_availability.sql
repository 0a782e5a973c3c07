SELECT hotel_id, room_id, id, checkin, available_rooms, created_at,
    last_value(CASE WHEN price > 0 THEN price END IGNORE NULLS) OVER history AS last_price,
    row_number() OVER history AS rows_seen
FROM daily_snapshots
WHERE room_id <> 0 AND available_rooms >= 0
WINDOW history AS (PARTITION BY hotel_id, room_id ORDER BY checkin, created_at, id)
QUALIFY lead(id) OVER history IS NULL
