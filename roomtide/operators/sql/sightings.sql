-- uses: page_rows
SELECT * FROM page_rows WHERE is_header AND room_type IS NOT NULL
