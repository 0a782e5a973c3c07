SELECT hotel_id,
    nullif(lower(trim(country, :white_space)), '') AS country,
    nullif(lower(trim(city, :white_space)), '') AS city
FROM hotels
