-- uses: extract_hotel_fields
WITH clues AS (
    SELECT page_id, hotel_id,
        list_filter(['Villa', 'Villas', 'Guesthouse', 'Homestay', 'Bungalows', 'Resort'],
            lambda word: contains(title, word))[-1] AS keyword,
        nullif(regexp_extract(breadcrumb, 'All[' || :white_space || ']+(.+)', 1), '') AS category
    FROM extract_hotel_fields
    WHERE title IS NOT NULL
)
SELECT page_id, hotel_id, coalesce(keyword, upper(category[1]) || lower(category[2:]), 'Hotel') AS property_type,
    CASE WHEN keyword IS NOT NULL THEN 'title' WHEN category IS NOT NULL THEN 'breadcrumb' ELSE 'default' END AS basis
FROM clues
