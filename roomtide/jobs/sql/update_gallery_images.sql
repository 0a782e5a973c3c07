-- uses: page_markup
WITH source AS (
    SELECT hotel_id, page_id, regexp_extract_all(markup, 'data-thumb-url=["'']([^"'']*)', 1)
        || regexp_extract_all(markup, 'bh-photo-grid-thumb[^>]*><img[^>]* src=["'']([^"'']*)', 1) AS photos
    FROM page_markup
    WHERE crawl = 'daily' AND len(photos) > 0
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT hotel_id,
    coalesce(array_to_string(photos, ',').replace('&amp;', '&').replace('max300', 'max500'), images) AS images, page_id
FROM hotels LEFT JOIN source USING (hotel_id)
