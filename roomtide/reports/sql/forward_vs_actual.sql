-- uses: readings, forward_totals
SELECT a.*, run_date, available AS forward_available, available - actual_available AS late_pickup
FROM (SELECT hotel_id, checkin, sum(available_rooms)::BIGINT AS actual_available FROM readings GROUP BY ALL) a
ASOF LEFT JOIN forward_totals f ON a.hotel_id = f.hotel_id AND a.checkin = f.checkin AND a.checkin - 7 >= f.run_date
