WITH pages AS (
    SELECT DISTINCT TRY_CAST(trim(line_text, :white_space) AS BIGINT) AS region_id,
        unnest(range(1, 60))::INTEGER AS page_number
    FROM list_lines
    WHERE list_name = 'regions' AND regexp_full_match(trim(line_text, :white_space), '[0-9]+')
)
SELECT *, 'checkout_date=2024-09-15&order_by=popularity&filter_by_currency=AED&include_adjacency=true&room_number=1'
    || '&dest_id=' || region_id || '&dest_type=region&adults_number=2&page_number=' || page_number
    || '&checkin_date=2024-09-14&locale=en-gb&units=metric' AS query_string
FROM pages
WHERE region_id IS NOT NULL
