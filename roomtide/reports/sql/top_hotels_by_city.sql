-- uses: sales, hotel_places
WITH totals AS (
    SELECT hotel_id, sum(capacity)::BIGINT AS capacity, sum(sold)::BIGINT AS sold,
        sum(sold) / sum(capacity) AS occupancy
    FROM sales
    GROUP BY hotel_id
    HAVING count(DISTINCT checkin) >= 14
)
SELECT country, city,
    row_number() OVER (PARTITION BY country, city ORDER BY occupancy DESC, capacity DESC, hotel_id)::INTEGER AS place,
    totals.*
FROM totals JOIN hotel_places USING (hotel_id)
WHERE country IS NOT NULL AND city IS NOT NULL
QUALIFY place <= 5
