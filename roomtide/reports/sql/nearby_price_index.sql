-- uses: normalize_hotels
WITH places AS (
    SELECT hotel_id, radians(latitude) AS lat, radians(longitude) AS lng, min(price) AS lowest_price
    FROM normalize_hotels JOIN room_master USING (hotel_id)
    WHERE latitude IS NOT NULL AND active AND price > 0
    GROUP BY ALL
), near AS (
    SELECT a.hotel_id, b.lowest_price::DOUBLE AS other_price
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 2 / 6371 AND a.lat + 2 / 6371
    WHERE a.hotel_id <> b.hotel_id
        AND sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
            <= sin(0.5 / 6371) ** 2
)
SELECT hotel_id, lowest_price, count(other_price) AS neighbours, median(other_price) AS median_price,
    lowest_price / median_price AS price_index
FROM places LEFT JOIN near USING (hotel_id)
GROUP BY hotel_id, lowest_price
