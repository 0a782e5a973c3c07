-- uses: schedule_nights
SELECT *, checkin + 1 AS checkout, row_number() OVER (PARTITION BY run_date, schedule ORDER BY checkin)::INTEGER AS seq
FROM schedule_nights
WHERE run_date IN (SELECT CAST(created_at AS DATE) FROM hotels)
