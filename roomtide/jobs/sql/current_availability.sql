-- uses: sightings
SELECT hotel_id, room_type, checkin, checkout, available AS available_rooms,
    CAST(fetched_at + INTERVAL 8 HOUR AS DATE) AS local_date
FROM sightings SEMI JOIN hotels USING (hotel_id)
WHERE crawl = 'tonight'
QUALIFY row_number() OVER (PARTITION BY hotel_id, room_type, checkin, checkout ORDER BY fetched_at, page_id,
    row_idx) = 1
