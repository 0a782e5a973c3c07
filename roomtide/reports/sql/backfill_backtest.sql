-- uses: readings
WITH estimates AS (
    SELECT hotel_id, room_id,
        least(round_even(avg(available_rooms), 0), coalesce(any_value(max_available), 0)) AS estimate
    FROM readings JOIN room_master USING (hotel_id, room_id)
    WHERE checkin BETWEEN '2024-09-15' AND '2024-10-14'
    GROUP BY hotel_id, room_id
)
SELECT hotel_id, count(*) AS tests, count(*) FILTER (estimate = available_rooms) AS exact_hits,
    avg(estimate - available_rooms) AS mean_error, avg(abs(estimate - available_rooms)) AS mean_abs_error
FROM readings JOIN estimates USING (hotel_id, room_id)
WHERE checkin BETWEEN '2024-10-15' AND '2024-10-26'
GROUP BY hotel_id
