-- uses: readings
SELECT r.*, m.room_type AS master_type, m.price AS master_price, m.max_available AS capacity,
    greatest(m.max_available - r.available_rooms, 0) AS sold
FROM readings r JOIN room_master m USING (hotel_id, room_id)
WHERE m.max_available > 0
