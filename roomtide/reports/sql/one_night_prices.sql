-- All prices of each group that approx_price_quantiles summarises, in order.
-- uses: readings, hotel_places
SELECT coalesce(country, 'unknown') AS country, date_trunc('month', checkin)::DATE AS month_start,
    list(price ORDER BY price) AS prices
FROM readings LEFT JOIN hotel_places USING (hotel_id)
WHERE price > 0 AND checkout = checkin + 1
GROUP BY ALL
