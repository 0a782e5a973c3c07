-- uses: daily_pages, page_rows
SELECT page_id, hotel_id, room_id, room_type, available AS available_rooms, price, checkin, checkout, 'page' AS origin
FROM page_rows SEMI JOIN daily_pages USING (page_id)
WHERE is_header
UNION ALL
SELECT page_id, hotel_id, room_id, CASE WHEN state = 'rooms' THEN room_type END, 0, NULL, checkin, checkout,
    CASE WHEN state = 'rooms' THEN 'absent' ELSE 'sold_out' END
FROM daily_pages JOIN room_master USING (hotel_id) ANTI JOIN (FROM page_rows WHERE is_header) USING (page_id, room_id)
WHERE active
