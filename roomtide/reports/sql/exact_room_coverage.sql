-- The true numbers that approx_room_coverage estimates.
SELECT grain, date_trunc(grain, checkin)::DATE AS period_start, count(*) AS row_count,
    count(DISTINCT hotel_id) AS hotels,
    count(DISTINCT (hotel_id, room_id)) FILTER (room_id <> 0) AS rooms
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM daily_snapshots)
GROUP BY ALL
