-- uses: sales
WITH amenities AS (
    SELECT DISTINCT hotel_id, lower(trim(title, :white_space)) AS amenity
    FROM hotel_facilities JOIN facilities USING (facility_id)
    WHERE amenity <> ''
)
SELECT amenity, count(DISTINCT hotel_id) AS hotels_with,
    (SELECT count(DISTINCT hotel_id) FROM sales) - hotels_with AS hotels_without,
    sum(sold) / sum(capacity) AS occupancy_with,
    ((SELECT sum(sold) FROM sales) - sum(sold)) / nullif((SELECT sum(capacity) FROM sales) - sum(capacity), 0)
        AS occupancy_without
FROM amenities JOIN sales USING (hotel_id)
GROUP BY amenity
