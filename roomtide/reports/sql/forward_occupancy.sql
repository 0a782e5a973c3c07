-- uses: forward_counts
WITH names AS (
    SELECT hotel_id, room_type, sum(max_available) AS capacity FROM room_master
    WHERE active AND max_available > 0 AND room_type IS NOT NULL
    GROUP BY ALL
), nights AS (
    SELECT hotel_id, run_date, checkin, coalesce(sum(available) FILTER (capacity IS NULL), 0) AS unmatched
    FROM forward_counts LEFT JOIN names USING (hotel_id, room_type)
    GROUP BY ALL
), totals AS (
    SELECT hotel_id, run_date, checkin, coalesce(sum(capacity), 0)::BIGINT AS capacity,
        sum(greatest(capacity - coalesce(available, 0), 0))::BIGINT AS sold, unmatched::BIGINT AS unmatched_available
    FROM nights LEFT JOIN names USING (hotel_id) LEFT JOIN forward_counts USING (hotel_id, run_date, checkin, room_type)
    GROUP BY ALL
)
SELECT *, sold / nullif(capacity, 0) AS occupancy FROM totals
