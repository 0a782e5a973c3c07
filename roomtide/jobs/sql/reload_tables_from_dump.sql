WITH records(table_name, record) AS (
    SELECT 'hotels', to_json(t) FROM hotels t
    UNION ALL SELECT 'hotel_links', to_json(t) FROM hotel_links t
    UNION ALL SELECT 'rooms', to_json(t) FROM rooms t
    UNION ALL SELECT 'room_master', to_json(t) FROM room_master t
    UNION ALL SELECT 'daily_snapshots', to_json(t) FROM daily_snapshots t
    UNION ALL SELECT 'month_snapshots', to_json(t) FROM month_snapshots t
), cells AS (
    SELECT table_name, column_name, data_type, record ->> column_name AS value
    FROM records JOIN (SELECT DISTINCT table_name, column_name, data_type
        FROM information_schema.columns) USING (table_name)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(strlen(value)), 0)::BIGINT END AS text_bytes
FROM cells
GROUP BY table_name, column_name, data_type
