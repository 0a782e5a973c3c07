-- uses: sightings
WITH seen AS (
    SELECT hotel_id, room_type, first(room_id ORDER BY checkin, page_id, row_idx) AS room_id,
        max(available) AS max_available, last(price ORDER BY checkin, page_id, row_idx) AS price
    FROM sightings
    WHERE crawl = 'far' AND available > 0
    GROUP BY hotel_id, room_type
), others AS (
    SELECT *, hotel_id IN (SELECT hotel_id FROM hotel_pages WHERE crawl = 'far') AS visited
    FROM rooms ANTI JOIN seen USING (hotel_id, room_type)
)
SELECT seen.*, true AS active, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM seen LEFT JOIN rooms USING (hotel_id, room_type)
UNION ALL
SELECT hotel_id, room_type, NULL, max_available, price, active AND NOT visited,
    CASE WHEN visited THEN 'deactivated' ELSE 'untouched' END
FROM others
