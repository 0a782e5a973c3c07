-- uses: sightings
SELECT page_id, row_idx, room_type, available,
    sum(available) OVER (PARTITION BY page_id, room_type ORDER BY row_idx)::BIGINT AS running_available,
    count(DISTINCT room_type) OVER (PARTITION BY page_id ORDER BY row_idx)::INTEGER AS names_so_far
FROM sightings
WHERE crawl = 'month'
