WITH listings AS (
    SELECT *, regexp_replace(regexp_extract(link, '^[^?#]*'), '\.en-gb\.html$', '.html') AS listing
    FROM (SELECT id, link FROM hotel_links UNION ALL SELECT NULL, link FROM hotels)
)
SELECT listing, min(id) AS id, arg_min(link, id) AS link, count(*) AS link_count
FROM listings
GROUP BY listing
HAVING count(listings.id) = count(*)
