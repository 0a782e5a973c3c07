WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY hotel_id, crawl ORDER BY fetched_at) + INTERVAL 10 MINUTE
        AS begins
    FROM (SELECT DISTINCT page_id, hotel_id, crawl, checkin, fetched_at, status FROM hotel_pages)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY hotel_id, crawl ORDER BY fetched_at) AS visit FROM gaps
)
SELECT hotel_id, crawl, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS page_count,
    count(DISTINCT checkin) AS nights, count(*) FILTER (status <> 'ok') AS failed
FROM numbered
GROUP BY hotel_id, crawl, visit
