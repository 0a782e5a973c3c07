-- uses: page_states, take_daily_snapshot, update_gallery_images, plan_min_stay_retries
SELECT page_id, p.hotel_id, state, count(origin) AS snapshot_rows, count(*) FILTER (origin <> 'page') AS filled_rows,
    coalesce(sum(available_rooms), 0)::BIGINT AS rooms_free, images, r.checkout AS retry_checkout, url AS retry_url
FROM page_states p
    LEFT JOIN take_daily_snapshot USING (page_id)
    LEFT JOIN update_gallery_images USING (page_id)
    LEFT JOIN plan_min_stay_retries r USING (page_id)
WHERE p.crawl = 'daily'
GROUP BY ALL
