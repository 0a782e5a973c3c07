WITH checked AS (
    SELECT id, unnest([
        CASE WHEN coalesce(s.room_id, 0) = 0 THEN 'missing_room_id' END,
        CASE WHEN coalesce(trim(s.room_type, :white_space), '') = '' THEN 'missing_room_type' END,
        CASE WHEN coalesce(available_rooms, -1) < 0 THEN 'bad_count' END,
        CASE WHEN available_rooms > 0 AND coalesce(s.price, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN checkout <= checkin THEN 'bad_stay' END,
        CASE WHEN s.room_id <> 0 AND m.room_id IS NULL THEN 'unknown_room' END,
        CASE WHEN hotel_id NOT IN (SELECT hotel_id FROM hotels) THEN 'unknown_hotel' END
    ]) AS problem, hotel_id
    FROM daily_snapshots s LEFT JOIN room_master m USING (hotel_id, room_id)
)
FROM checked WHERE problem IS NOT NULL
