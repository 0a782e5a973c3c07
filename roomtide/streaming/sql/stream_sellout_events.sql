-- uses: readings
SELECT r.hotel_id, r.room_id, r.checkin, CASE WHEN r.available_rooms = 0 THEN 'sold_out' ELSE 'reopened' END AS event,
    r.available_rooms, p.checkin AS previous_checkin, p.available_rooms AS previous_available
FROM readings r ASOF JOIN readings p ON r.hotel_id = p.hotel_id AND r.room_id = p.room_id AND r.checkin > p.checkin
WHERE (r.available_rooms = 0) <> (p.available_rooms = 0)
