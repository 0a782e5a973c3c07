-- uses: import_regions, imported_hotels
WITH planned AS (
    SELECT DISTINCT region_id, unnest(range(1, 60))::INTEGER AS page_number FROM import_regions
), answers AS (
    SELECT DISTINCT payload_id, region_id, page_number,
        json_type(CASE WHEN json_valid(body) THEN body END, '$.result') = 'ARRAY' AS is_usable
    FROM api_payloads
    WHERE endpoint = 'hotels'
)
SELECT region_id, page_number,
    'checkout_date=2024-09-15&order_by=popularity&filter_by_currency=AED&include_adjacency=true&room_number=1'
    || '&dest_id=' || region_id || '&dest_type=region&adults_number=2&page_number=' || page_number
    || '&checkin_date=2024-09-14&locale=en-gb&units=metric' AS query_string,
    count(DISTINCT payload_id) AS attempts,
    CASE WHEN attempts = 0 THEN 'pending' WHEN bool_or(is_usable) THEN 'answered' ELSE 'failed' END AS state,
    count(link) AS hotels_added
FROM planned LEFT JOIN answers USING (region_id, page_number) LEFT JOIN imported_hotels USING (payload_id)
GROUP BY region_id, page_number
