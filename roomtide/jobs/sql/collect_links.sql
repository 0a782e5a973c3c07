-- uses: found_links
SELECT link, false AS is_new, NULL::BIGINT AS page_id FROM hotel_links
UNION ALL
SELECT link, true, page_id FROM found_links
WHERE link_key NOT IN (SELECT left(link, 255) FROM hotel_links)
QUALIFY row_number() OVER (PARTITION BY link_key ORDER BY fetched_at, page_id, place) = 1
