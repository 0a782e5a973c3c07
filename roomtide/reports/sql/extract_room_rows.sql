-- uses: page_rows
SELECT page_id, row_idx, hotel_id, is_header, rowspan, room_id, room_type, price_text, persons_text, price, available
FROM page_rows
