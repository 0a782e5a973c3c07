-- uses: payload_items
SELECT payload_id, item_idx, TRY_CAST(item ->> 'region_id' AS BIGINT) AS region_id
FROM payload_items
WHERE endpoint = 'regions' AND regexp_full_match(json_extract(item, '$.region_id'), '-?[0-9]+|"[0-9]+"')
    AND region_id IS NOT NULL
