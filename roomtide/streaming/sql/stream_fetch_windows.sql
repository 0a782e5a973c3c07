WITH windows AS (
    SELECT DISTINCT page_id, crawl, status,
        time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM hotel_pages
)
SELECT window_start, crawl, count(*) AS page_count, count(*) FILTER (status <> 'ok') AS failed,
    count(*) FILTER (status IN ('http_429', 'http_403')) AS throttled, failed / page_count AS failure_rate
FROM windows
GROUP BY window_start, crawl
