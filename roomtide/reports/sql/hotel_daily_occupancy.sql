-- uses: sales
WITH nights AS (
    SELECT hotel_id, checkin, count(*) AS rooms_read, sum(capacity)::BIGINT AS capacity, sum(sold)::BIGINT AS sold
    FROM sales
    GROUP BY ALL
)
SELECT n.*, n.sold / n.capacity AS occupancy,
    sum(p.sold) FILTER (n.checkin - p.checkin < 7) / sum(p.capacity) FILTER (n.checkin - p.checkin < 7) AS occupancy_7d,
    sum(p.sold) / sum(p.capacity) AS occupancy_28d
FROM nights n JOIN nights p ON n.hotel_id = p.hotel_id AND n.checkin - p.checkin BETWEEN 0 AND 27
GROUP BY ALL
