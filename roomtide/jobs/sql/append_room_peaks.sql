-- uses: sightings
SELECT hotel_id, room_type, max_available, active, price, false AS inserted FROM rooms
UNION ALL
SELECT hotel_id, room_type, max(available), true, first(price ORDER BY checkin, page_id, row_idx), true
FROM sightings ANTI JOIN rooms USING (hotel_id, room_type)
WHERE crawl = 'week'
GROUP BY hotel_id, room_type
