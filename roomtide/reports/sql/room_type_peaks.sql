-- uses: sightings
SELECT hotel_id, room_type, max(total)::BIGINT AS peak_available, count(*) AS pages_seen
FROM (SELECT page_id, hotel_id, room_type, sum(available) AS total FROM sightings WHERE crawl = 'weekly' GROUP BY ALL)
GROUP BY ALL
