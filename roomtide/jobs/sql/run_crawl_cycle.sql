-- uses: collect_links, refresh_room_master, daily_pages, take_month_snapshot
WITH shown AS (
    FROM page_rows SEMI JOIN daily_pages USING (page_id) WHERE is_header
), not_shown AS (
    FROM daily_pages JOIN refresh_room_master USING (hotel_id) ANTI JOIN shown USING (page_id, room_id) WHERE active
)
SELECT 1 AS stage_no, 'collect_links' AS stage, 'hotel_links' AS table_name,
    count(*) AS rows_before, (SELECT count(*) FROM collect_links) AS rows_after FROM hotel_links
UNION ALL
SELECT 2, 'update_hotel_details', 'hotels', count(*), count(*) FROM hotels
UNION ALL
SELECT 3, 'refresh_room_master', 'room_master', count(*), (SELECT count(*) FROM refresh_room_master) FROM room_master
UNION ALL
SELECT 4, 'take_daily_snapshot', 'daily_snapshots', count(*),
    count(*) + (SELECT count(*) FROM shown) + (SELECT count(*) FROM not_shown) FROM daily_snapshots
UNION ALL
SELECT 5, 'take_month_snapshot', 'month_snapshots', count(*),
    count(*) + (SELECT count(*) FROM take_month_snapshot) FROM month_snapshots
