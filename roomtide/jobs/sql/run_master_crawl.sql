-- uses: page_states, sightings, plan_room_probes, plan_min_stay_retries
WITH linked AS (
    FROM hotels WHERE link IS NOT NULL
), selected AS (
    SELECT 'all' AS run_mode, hotel_id FROM linked
    UNION ALL SELECT 'priority', hotel_id FROM linked WHERE priority > 0
    UNION ALL SELECT 'id', min(hotel_id) FROM linked
), fetched AS (
    FROM page_states WHERE crawl = 'master' AND run_date = DATE '2024-11-11'
), nights AS (
    SELECT *, EXISTS (FROM fetched f WHERE is_complete AND f.hotel_id = p.hotel_id AND f.checkin = p.checkin) AS done
    FROM plan_room_probes p
    WHERE crawl = 'master'
), progress AS (
    SELECT hotel_id, count(*) FILTER (done) AS nights_captured, min(checkin) FILTER (NOT done) AS next_checkin,
        arg_min(url, checkin) FILTER (NOT done) AS next_url
    FROM nights
    GROUP BY hotel_id
), seen AS (
    SELECT DISTINCT hotel_id, room_id FROM sightings SEMI JOIN fetched USING (page_id) WHERE room_id IS NOT NULL
), events AS (
    SELECT hotel_id, 'retry' AS kind FROM plan_min_stay_retries SEMI JOIN fetched USING (page_id)
    UNION ALL SELECT hotel_id, 'inserted' FROM seen ANTI JOIN room_master USING (hotel_id, room_id)
    UNION ALL SELECT hotel_id, 'updated' FROM seen SEMI JOIN room_master USING (hotel_id, room_id)
    UNION ALL SELECT hotel_id, 'deactivated'
    FROM room_master ANTI JOIN seen USING (hotel_id, room_id) SEMI JOIN fetched USING (hotel_id)
)
SELECT run_mode, progress.*, count(*) FILTER (kind = 'retry') AS retries,
    count(*) FILTER (kind = 'inserted') AS inserted, count(*) FILTER (kind = 'updated') AS updated,
    count(*) FILTER (kind = 'deactivated') AS deactivated
FROM selected JOIN progress USING (hotel_id) LEFT JOIN events USING (hotel_id)
GROUP BY ALL
