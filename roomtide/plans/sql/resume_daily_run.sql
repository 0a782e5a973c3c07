-- uses: probe_templates
WITH begun AS (
    SELECT hotel_id, count(*) AS stored, hotel_id = max(hotel_id) OVER (PARTITION BY abs(hotel_id % 2)) AS is_last
    FROM daily_snapshots
    WHERE created_at >= '2024-11-10'
    GROUP BY hotel_id
)
SELECT hotel_id, abs(hotel_id % 2)::INTEGER AS shard, CASE WHEN is_last THEN 'redo' ELSE 'pending' END AS reason,
    coalesce(stored, 0) AS rows_deleted, DATE '2024-11-10' AS checkin, DATE '2024-11-11' AS checkout,
    template.replace('<in>', '2024-11-10').replace('<out>', '2024-11-11') AS url
FROM hotels LEFT JOIN begun USING (hotel_id) LEFT JOIN probe_templates USING (link)
WHERE is_last IS NOT false
