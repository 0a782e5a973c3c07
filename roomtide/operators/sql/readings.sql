SELECT * FROM daily_snapshots
WHERE available_rooms >= 0 AND room_id <> 0
QUALIFY row_number() OVER (PARTITION BY hotel_id, room_id, checkin ORDER BY created_at DESC, id DESC) = 1
