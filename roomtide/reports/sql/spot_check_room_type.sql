SELECT hotel_id, room_id, avg(available_rooms) AS avg_available
FROM daily_snapshots
WHERE room_type = 'Two-Bedroom Villa' AND room_id <> 0 AND checkin BETWEEN '2024-09-28' AND '2024-10-27'
GROUP BY ALL
ORDER BY room_id, hotel_id
LIMIT 10
