-- uses: sales
SELECT hotel_id, master_type AS room_type, sum(capacity) FILTER (is_first)::BIGINT AS max_available,
    count(*) AS readings, sum(sold) / sum(capacity) AS occupancy_rate
FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id, room_id) = 1 AS is_first FROM sales)
WHERE master_type IS NOT NULL
GROUP BY hotel_id, master_type
