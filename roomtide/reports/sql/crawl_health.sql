-- uses: page_states, page_rows
WITH delivered AS (
    SELECT run_date, crawl, count(*) AS deliveries FROM hotel_pages GROUP BY ALL
), states AS (
    SELECT run_date, crawl, count(*) AS page_count, count(DISTINCT hotel_id) AS hotel_count,
        count(*) FILTER (state = 'failed') AS failed, count(*) FILTER (state = 'broken') AS broken,
        count(*) FILTER (state = 'rooms') AS with_rooms, count(*) FILTER (state = 'min_stay') AS min_stay
    FROM page_states
    GROUP BY ALL
)
SELECT delivered.*, states.* EXCLUDE (run_date, crawl), count(row_idx) AS header_rows,
    count(row_idx) - count(room_id) AS without_id, count(row_idx) - count(room_type) AS without_name,
    count(row_idx) - count(price) AS without_price
FROM delivered JOIN states USING (run_date, crawl) LEFT JOIN (FROM page_rows WHERE is_header) USING (run_date, crawl)
GROUP BY ALL
