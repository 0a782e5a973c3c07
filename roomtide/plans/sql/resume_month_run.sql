-- uses: probe_templates
WITH begun AS (
    SELECT hotel_id, hotel_id = max(hotel_id) OVER (PARTITION BY abs(hotel_id % 2)) AS is_last
    FROM month_snapshots
    WHERE created_at >= '2024-11-10'
    GROUP BY hotel_id
), due AS (
    SELECT hotel_id, is_last, template, unnest(range(30))::INTEGER AS days
    FROM hotels LEFT JOIN begun USING (hotel_id) JOIN probe_templates USING (link)
    WHERE is_last IS NOT false
)
SELECT hotel_id, DATE '2024-11-10' + days AS checkin, checkin + 1 AS checkout, abs(hotel_id % 2)::INTEGER AS shard,
    CASE WHEN is_last THEN 'redo' ELSE 'pending' END AS reason, days AS priority,
    template.replace('<in>', checkin::VARCHAR).replace('<out>', checkout::VARCHAR) AS url
FROM due
