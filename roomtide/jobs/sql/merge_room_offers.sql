-- uses: extract_offers
WITH latest AS (
    SELECT page_id, checkin, checkout FROM page_markup
    WHERE crawl = 'offers' AND is_complete
    QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT hotel_id, row_idx, room_type, greatest(o.max_people, r.max_people) AS max_people, o.price,
    greatest(available, r.max_available) AS max_available, checkin, checkout,
    CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM extract_offers o JOIN latest USING (page_id) LEFT JOIN rooms r USING (hotel_id, room_type)
