-- uses: forward_totals
SELECT t.*, p.run_date AS previous_run, p.available AS previous_available, p.available - t.available AS pickup,
    pickup / (t.run_date - p.run_date) AS pickup_per_day
FROM forward_totals t
ASOF JOIN forward_totals p ON t.hotel_id = p.hotel_id AND t.checkin = p.checkin AND t.run_date > p.run_date
