WITH answers AS (
    SELECT DISTINCT payload_id, endpoint, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.result[*]') AS items
    FROM api_payloads
)
SELECT * EXCLUDE (items), unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_idx
FROM answers
