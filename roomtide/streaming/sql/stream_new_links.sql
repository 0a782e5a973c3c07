-- When all pages arrive in one batch. Otherwise `link` is the smallest of the key's first batch.
-- uses: found_links
SELECT link_key, min(link) AS link
FROM found_links
WHERE link_key NOT IN (SELECT left(link, 255) FROM hotel_links)
GROUP BY link_key
