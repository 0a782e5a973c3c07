SELECT *, count(*) OVER same_key AS versions
FROM daily_snapshots
WINDOW same_key AS (
    PARTITION BY hotel_id, checkin, checkout, coalesce(room_id, 0), CASE WHEN coalesce(room_id, 0) = 0
        THEN room_type END)
QUALIFY row_number() OVER (same_key ORDER BY created_at DESC, id DESC) = 1
