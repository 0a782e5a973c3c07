SELECT hotel_id, CAST(created_at AS DATE) AS run_date, room_type, checkin, checkout, id, max_available_rooms,
    count(*) OVER same_key AS versions
FROM month_snapshots
WINDOW same_key AS (PARTITION BY hotel_id, CAST(created_at AS DATE), room_type, checkin, checkout)
QUALIFY row_number() OVER (same_key ORDER BY max_available_rooms IS NULL, created_at DESC, id DESC) = 1
