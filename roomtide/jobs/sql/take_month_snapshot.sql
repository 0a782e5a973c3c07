-- uses: sightings
WITH latest AS (
    SELECT page_id FROM page_markup
    WHERE crawl = 'month' AND is_complete
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, run_date, checkin, checkout ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT hotel_id, run_date, checkin, checkout, room_type, sum(available)::BIGINT AS max_available_rooms
FROM sightings SEMI JOIN latest USING (page_id)
GROUP BY ALL
