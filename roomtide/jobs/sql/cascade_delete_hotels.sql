-- uses: page_states
WITH closed AS (
    SELECT hotel_id FROM page_states SEMI JOIN hotels USING (hotel_id)
    WHERE is_complete
    GROUP BY hotel_id
    HAVING last(state ORDER BY fetched_at, page_id) = 'not_bookable'
), held(table_name, hotel_id) AS (
    SELECT 'hotels', hotel_id FROM hotels
    UNION ALL SELECT 'daily_snapshots', hotel_id FROM daily_snapshots
    UNION ALL SELECT 'month_snapshots', hotel_id FROM month_snapshots
    UNION ALL SELECT 'room_master', hotel_id FROM room_master
    UNION ALL SELECT 'rooms', hotel_id FROM rooms
    UNION ALL SELECT 'hotel_facilities', hotel_id FROM hotel_facilities
)
SELECT table_name, count(*) AS rows_before, count(c.hotel_id) AS rows_deleted,
    count(*) - count(h.hotel_id) AS rows_orphaned, count(h.hotel_id) - count(c.hotel_id) AS rows_after
FROM held LEFT JOIN hotels h USING (hotel_id) LEFT JOIN closed c USING (hotel_id)
GROUP BY table_name
