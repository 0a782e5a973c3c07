SELECT id, hotel_id, room_id, checkin, m.room_type
FROM daily_snapshots s JOIN room_master m USING (hotel_id, room_id)
WHERE s.room_type IS NULL AND room_id <> 0 AND trim(m.room_type, :white_space) <> ''
