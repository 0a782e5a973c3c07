-- uses: sales, hotel_places
WITH placed AS (
    SELECT date_trunc('month', checkin)::DATE AS month_start, 'city' AS grain, coalesce(country, 'unknown') AS country,
        coalesce(city, 'unknown') AS city, hotel_id, capacity, sold
    FROM sales LEFT JOIN hotel_places USING (hotel_id)
), grains AS (
    FROM placed
    UNION ALL SELECT * REPLACE ('country' AS grain, 'all' AS city) FROM placed
    UNION ALL SELECT * REPLACE ('total' AS grain, 'all' AS country, 'all' AS city) FROM placed
)
SELECT month_start, grain, country, city, count(DISTINCT hotel_id) AS hotel_count,
    sum(capacity)::BIGINT AS capacity, sum(sold)::BIGINT AS sold, sum(sold) / sum(capacity) AS occupancy
FROM grains
GROUP BY ALL
