-- uses: page_rows
SELECT r.page_id, r.row_idx, r.hotel_id, h.room_id, h.room_type,
    list_max(regexp_extract_all(string_split(r.persons_text, ':')[-1], '[0-9]+')::INTEGER[]) AS max_people,
    TRY_CAST(regexp_replace(r.price_text, '[^0-9.]', '', 'g') AS DECIMAL(12, 2)) AS price, r.available
FROM page_rows r ASOF JOIN (FROM page_rows WHERE is_header) h ON r.page_id = h.page_id AND r.row_idx >= h.row_idx
WHERE r.row_idx - h.row_idx < h.rowspan
