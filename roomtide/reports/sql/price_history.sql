-- uses: readings
WITH priced AS (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, room_id ORDER BY checkin)
        - row_number() OVER (PARTITION BY hotel_id, room_id, price ORDER BY checkin) AS period
    FROM readings
    WHERE price > 0 AND checkout = checkin + 1
), periods AS (
    SELECT hotel_id, room_id, price, period, min(checkin) AS valid_from, count(*) AS readings FROM priced GROUP BY ALL
)
SELECT hotel_id, room_id, valid_from, lead(valid_from) OVER history AS valid_to, price, readings,
    price - lag(price) OVER history AS price_change
FROM periods
WINDOW history AS (PARTITION BY hotel_id, room_id ORDER BY valid_from)
