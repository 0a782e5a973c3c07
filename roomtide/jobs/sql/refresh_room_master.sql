-- uses: sightings
WITH winners AS (
    FROM sightings
    WHERE crawl = 'master' AND room_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hotel_id, room_id ORDER BY available DESC, checkin, page_id, row_idx) = 1
), others AS (
    SELECT *, hotel_id IN (SELECT hotel_id FROM hotel_pages WHERE crawl = 'master') AS visited
    FROM room_master ANTI JOIN winners USING (hotel_id, room_id)
)
SELECT hotel_id, room_id, w.room_type, available AS max_available, true AS active, w.price,
    CASE WHEN m.hotel_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM winners w LEFT JOIN room_master m USING (hotel_id, room_id)
UNION ALL
SELECT hotel_id, room_id, room_type, max_available, active AND NOT visited, price,
    CASE WHEN visited THEN 'deactivated' ELSE 'untouched' END
FROM others
