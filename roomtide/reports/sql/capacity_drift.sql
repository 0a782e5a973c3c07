-- uses: readings
SELECT hotel_id, room_id, max_available, max(available_rooms) AS peak_available, count(*) AS nights_read,
    count(*) FILTER (available_rooms > coalesce(max_available, 0)) AS nights_over,
    max(checkin) FILTER (available_rooms > coalesce(max_available, 0)) AS last_over
FROM readings JOIN room_master USING (hotel_id, room_id)
GROUP BY ALL
HAVING nights_over > 0
