SELECT hotel_id, room_id, m.room_type, count(*) AS row_count, sum(available_rooms)::DOUBLE / count(*) AS avg_available,
    (max(available_rooms) - min(available_rooms)) / 2 AS variation, max_available, m.price
FROM daily_snapshots JOIN room_master m USING (hotel_id, room_id)
WHERE checkin BETWEEN '2024-09-28' AND '2024-10-27' AND available_rooms IS NOT NULL AND room_id <> 0
GROUP BY ALL
