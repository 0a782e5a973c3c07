-- uses: forward_counts
WITH latest AS (
    FROM forward_counts QUALIFY run_date = max(run_date) OVER (PARTITION BY hotel_id)
), stays AS (
    SELECT hotel_id, room_type, checkin, unnest([3, 7]) AS nights, run_date FROM latest
)
SELECT s.*, min(available) AS rooms_free
FROM stays s JOIN latest l USING (hotel_id, room_type)
WHERE l.checkin >= s.checkin AND l.checkin < s.checkin + nights AND available > 0
GROUP BY s.hotel_id, s.room_type, s.checkin, nights, s.run_date
HAVING count(*) = nights
