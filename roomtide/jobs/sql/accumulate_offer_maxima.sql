-- uses: extract_offers, page_markup
WITH sighted AS (
    SELECT o.*, fetched_at, checkin, checkout,
        row_number() OVER (PARTITION BY page_id, room_type ORDER BY row_idx)::INTEGER AS offer_no
    FROM extract_offers o JOIN page_markup USING (page_id)
    WHERE crawl = 'offers' AND room_type IS NOT NULL
)
SELECT hotel_id, room_type, offer_no, max(greatest(s.max_people, r.max_people)) AS max_people,
    max(greatest(available, r.max_available)) AS max_available, last(s.price ORDER BY fetched_at, page_id) AS price,
    first(checkin ORDER BY fetched_at, page_id) AS checkin, first(checkout ORDER BY fetched_at, page_id) AS checkout,
    count(DISTINCT page_id) AS runs_seen
FROM sighted s LEFT JOIN rooms r USING (hotel_id, room_type)
GROUP BY hotel_id, room_type, offer_no
