WITH names AS (
    SELECT hotel_id, room_type, max(room_id) AS room_id, count(*) AS candidates FROM room_master GROUP BY ALL
)
SELECT n.*, count(*) FILTER (s.room_id IS NULL) AS rows_filled,
    count(*) FILTER (s.room_id <> n.room_id) AS rows_overwritten
FROM names n JOIN daily_snapshots s USING (hotel_id, room_type)
GROUP BY ALL
HAVING bool_or(s.room_id IS NULL AND checkin BETWEEN '2024-08-01' AND '2024-10-10')
