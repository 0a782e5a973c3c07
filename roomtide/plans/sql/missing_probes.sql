-- uses: schedule_nights
WITH due AS (
    SELECT DISTINCT hotel_id, crawl, p.run_date, n.checkin
    FROM hotel_pages p JOIN schedule_nights n ON p.run_date = n.run_date AND crawl = schedule
    WHERE crawl IN ('month', 'master', 'week', 'weekly', 'far')
)
SELECT due.*, count(DISTINCT page_id) AS attempts, last(status ORDER BY fetched_at, page_id) AS last_status
FROM due LEFT JOIN hotel_pages USING (hotel_id, crawl, run_date, checkin)
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok' AND contains(html, '</html>')) = 0
