WITH keys(table_name, key_text) AS (
    SELECT 'hotels', left(link, 255) FROM hotels
    UNION ALL SELECT 'hotel_links', left(link, 255) FROM hotel_links
    UNION ALL SELECT 'rooms', hotel_id || '|' || room_type FROM rooms
    UNION ALL SELECT 'room_master', room_id::VARCHAR FROM room_master
    UNION ALL SELECT 'daily_snapshots', hotel_id || '|' || room_id || '|' || checkin || '|' || checkout
    FROM daily_snapshots
    UNION ALL SELECT 'month_snapshots',
        hotel_id || '|' || room_type || '|' || checkin || '|' || checkout || '|' || created_at::DATE
        FROM month_snapshots
    UNION ALL SELECT 'facilities', title FROM facilities
    UNION ALL SELECT 'hotel_facilities', hotel_id || '|' || facility_id FROM hotel_facilities
)
SELECT *, count(*) AS row_count FROM keys WHERE key_text IS NOT NULL GROUP BY ALL HAVING row_count > 1
