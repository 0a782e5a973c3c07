-- uses: readings
WITH sold_out AS (
    SELECT *, checkin - row_number() OVER (PARTITION BY hotel_id, room_id ORDER BY checkin)::INTEGER AS streak
    FROM readings
    WHERE available_rooms = 0
), streaks AS (
    SELECT hotel_id, room_id, min(checkin) AS first_night, max(checkin) AS last_night, count(*)::INTEGER AS nights
    FROM sold_out
    GROUP BY hotel_id, room_id, streak
)
SELECT s.*, r.id IS NOT NULL AS reopened
FROM streaks s LEFT JOIN readings r ON s.hotel_id = r.hotel_id AND s.room_id = r.room_id AND r.checkin = last_night + 1
