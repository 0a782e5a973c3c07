SELECT hotel_id, room_type, checkin, CAST(created_at AS DATE) AS run_date, max_available_rooms AS available
FROM month_snapshots
WHERE max_available_rooms >= 0
QUALIFY row_number() OVER (PARTITION BY hotel_id, room_type, checkin, run_date ORDER BY created_at DESC, id DESC) = 1
