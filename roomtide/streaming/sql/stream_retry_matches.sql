-- uses: page_states
SELECT a.page_id, a.hotel_id, a.min_nights, r.page_id AS retry_page_id,
    date_sub('second', a.fetched_at, r.fetched_at) AS wait_seconds
FROM page_states a LEFT JOIN page_states r
    ON a.hotel_id = r.hotel_id AND a.crawl = r.crawl AND a.run_date = r.run_date AND a.checkin = r.checkin
    AND r.checkout = a.checkin + a.min_nights AND r.page_id <> a.page_id
    AND r.fetched_at BETWEEN a.fetched_at AND a.fetched_at + INTERVAL 1 HOUR
WHERE a.state = 'min_stay' AND a.crawl IN ('daily', 'master', 'week', 'weekly', 'far')
QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY r.fetched_at, r.page_id) = 1
