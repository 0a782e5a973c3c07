-- uses: sales
WITH prices AS (
    SELECT hotel_id, room_id, checkin, price / (checkout - checkin) AS nightly
    FROM readings WHERE price > 0 AND checkout > checkin
), rated AS (
    SELECT sales.*, coalesce(nightly, CASE WHEN master_price > 0 THEN master_price END) AS rate
    FROM sales ASOF LEFT JOIN prices USING (hotel_id, room_id, checkin)
), months AS (
    SELECT hotel_id, date_trunc('month', checkin)::DATE AS month_start, sum(capacity)::BIGINT AS capacity,
        sum(sold)::BIGINT AS sold, coalesce(sum(sold) FILTER (rate IS NOT NULL), 0)::BIGINT AS priced_sold,
        coalesce(sum(sold * rate), 0) AS revenue
    FROM rated
    GROUP BY ALL
)
SELECT *, revenue / nullif(priced_sold, 0) AS adr, revenue / capacity AS revpar FROM months
