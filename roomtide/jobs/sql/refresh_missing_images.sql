-- uses: page_markup
WITH source AS (
    SELECT hotel_id, list_transform(regexp_extract_all(markup, 'data-thumb-url=["'']([^"'']*)', 1),
        lambda url: '''' || replace(url, '&amp;', '&') || '''') AS photos
    FROM page_markup
    WHERE crawl = 'images' AND is_complete
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT h.hotel_id,
    CASE WHEN photos IS NULL THEN images ELSE concat('[', array_to_string(photos, ', '), ']') END AS images,
    photos IS NOT NULL AS refreshed
FROM hotels h LEFT JOIN source s ON h.hotel_id = s.hotel_id AND h.images = '[]'
