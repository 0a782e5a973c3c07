-- uses: page_states
SELECT * FROM page_states
WHERE crawl = 'daily' AND state NOT IN ('failed', 'broken', 'min_stay')
QUALIFY row_number() OVER (PARTITION BY hotel_id, checkin, checkout ORDER BY fetched_at DESC, page_id DESC) = 1
