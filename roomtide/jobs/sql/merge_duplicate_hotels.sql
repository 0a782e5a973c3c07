-- uses: duplicate_listing_groups
WITH held(table_name, hotel_id, subject) AS (
    SELECT 'room_master', hotel_id, json_array(room_id) FROM room_master
    UNION ALL SELECT 'rooms', hotel_id, json_array(room_type) FROM rooms
    UNION ALL SELECT 'hotel_facilities', hotel_id, json_array(facility_id) FROM hotel_facilities
    UNION ALL SELECT 'month_snapshots', hotel_id, json_array(room_type, checkin, checkout, created_at::DATE)
    FROM month_snapshots
    UNION ALL SELECT 'daily_snapshots', hotel_id,
        json_array(room_id, checkin, checkout, CASE WHEN coalesce(room_id, 0) = 0 THEN room_type END)
    FROM daily_snapshots
), judged AS (
    SELECT *, hotel_id = min(hotel_id) OVER (PARTITION BY table_name, group_id, subject) AS stays
    FROM held JOIN duplicate_listing_groups USING (hotel_id)
), given AS (
    SELECT hotel_id, table_name, count(*) AS had, count(*) FILTER (NOT stays) AS lost FROM judged GROUP BY ALL
), written AS (
    SELECT group_id AS hotel_id, table_name, count(*) AS has FROM judged WHERE stays GROUP BY ALL
), grid AS (
    SELECT *, unnest(['room_master', 'rooms', 'hotel_facilities', 'month_snapshots', 'daily_snapshots']) AS table_name
    FROM duplicate_listing_groups
)
SELECT hotel_id, table_name, group_id,
    coalesce(had, 0) AS rows_before, coalesce(lost, 0) AS rows_dropped, coalesce(has, 0) AS rows_after
FROM grid LEFT JOIN given USING (hotel_id, table_name) LEFT JOIN written USING (hotel_id, table_name)
