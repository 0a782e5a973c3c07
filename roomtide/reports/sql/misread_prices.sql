-- uses: readings
WITH priced AS (
    FROM readings WHERE price > 0 AND checkout = checkin + 1
), room_levels AS (
    SELECT hotel_id, room_id, quantile_disc(price, 0.25)::DOUBLE AS of_room FROM priced GROUP BY ALL
), hotel_levels AS (
    SELECT hotel_id, quantile_disc(of_room, 0.25) AS of_hotel FROM room_levels GROUP BY ALL
), levels AS (
    SELECT hotel_id, room_id, (SELECT quantile_disc(of_hotel, 0.5) FROM hotel_levels) AS of_market,
        of_hotel, of_room, price
    FROM room_levels JOIN hotel_levels USING (hotel_id) LEFT JOIN room_master USING (hotel_id, room_id)
), usual AS (
    SELECT hotel_id, room_id, CASE WHEN of_hotel < 30 * of_market THEN of_hotel ELSE of_market END AS by_hotel,
        CASE WHEN price > 0 AND price < 30 * by_hotel THEN price ELSE by_hotel END AS by_master,
        CASE WHEN of_room < 30 * by_master THEN of_room ELSE by_master END AS usual_price
    FROM levels
)
SELECT hotel_id, room_id, checkin, price, usual_price, (price * 0.01)::DECIMAL(19, 2) AS corrected_price
FROM priced JOIN usual USING (hotel_id, room_id)
WHERE price >= 30 * usual_price
