-- uses: probe_templates
WITH selected AS (
    SELECT 'all' AS run_mode, * FROM hotels
    UNION ALL SELECT 'priority', * FROM hotels WHERE priority > 0
    UNION ALL SELECT 'id', * FROM hotels WHERE hotel_id = (SELECT min(hotel_id) FROM hotels WHERE link IS NOT NULL)
    UNION ALL SELECT 'no_images', * FROM hotels WHERE images = '[]'
)
SELECT run_mode, hotel_id, DATE '2024-12-11' AS checkin, DATE '2024-12-12' AS checkout,
    template.replace('<in>', '2024-12-11').replace('<out>', '2024-12-12') AS url
FROM selected JOIN probe_templates USING (link)
