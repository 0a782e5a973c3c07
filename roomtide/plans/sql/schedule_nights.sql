-- The nights of every schedule, for each day on which a hotel was added or a run began.
WITH days AS (
    SELECT CAST(created_at AS DATE) AS run_date FROM hotels UNION SELECT run_date FROM hotel_pages
), ahead AS (
    SELECT run_date, days, run_date + days AS checkin
    FROM (SELECT run_date, unnest(range(200))::INTEGER AS days FROM days)
), months AS (
    SELECT run_date, (date_trunc('month', run_date) + to_months(unnest([1, 2, 3])))::DATE AS first_day FROM days
), weeks AS (
    SELECT run_date, first_day + (7 * ((day(run_date) - 1) // 7))::INTEGER AS target,
        date_trunc('week', CASE WHEN month(target) = month(first_day) THEN target ELSE target - 7 END)::DATE AS monday
    FROM months
)
SELECT run_date, 'master' AS schedule, monday + unnest(range(7))::INTEGER AS checkin FROM weeks
UNION ALL SELECT run_date, 'details', (run_date + INTERVAL 1 MONTH)::DATE FROM days
UNION ALL SELECT run_date, 'offers', (run_date + INTERVAL 3 MONTH)::DATE FROM days
UNION ALL SELECT run_date, 'daily', run_date FROM days
UNION ALL SELECT run_date, 'month', checkin FROM ahead WHERE days < 30
UNION ALL SELECT run_date, 'weekly', checkin FROM ahead WHERE days IN (7, 14, 21, 28)
UNION ALL SELECT run_date, 'week', checkin FROM ahead WHERE days BETWEEN 22 AND 28
UNION ALL SELECT run_date, 'far', checkin FROM ahead WHERE days IN (60, 61)
UNION ALL SELECT run_date, 'first_week', checkin
FROM ahead WHERE date_diff('month', run_date, checkin) = 5 AND day(checkin) <= 7
