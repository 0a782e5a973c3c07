-- uses: recoverable_room_keys
SELECT id, hotel_id, room_type, checkin, s.room_id AS old_room_id, coalesce(k.room_id, s.room_id) AS room_id
FROM daily_snapshots s LEFT JOIN recoverable_room_keys k USING (hotel_id, room_type)
