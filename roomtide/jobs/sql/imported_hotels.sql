-- The hotels that import_hotels adds, without their new ids, which may be any unused ones.
-- uses: payload_items
SELECT replace(item ->> 'url', '.html', '.en-gb.html') AS link,
    CASE WHEN json_type(item, '$.hotel_name_trans') = 'VARCHAR' THEN item ->> 'hotel_name_trans' END AS title,
    'Spain' AS country, payload_id
FROM payload_items
WHERE endpoint = 'hotels' AND json_type(item, '$.url') = 'VARCHAR'
    AND left(link, 255) NOT IN (SELECT left(h.link, 255) FROM hotels h WHERE h.link IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY left(link, 255) ORDER BY fetched_at, payload_id, item_idx) = 1
