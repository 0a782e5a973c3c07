-- uses: probe_templates
WITH spans(crawl, first_night, nights, step) AS (
    VALUES ('master', DATE '2024-12-02', 7, 1), ('master', DATE '2025-01-06', 7, 1),
        ('master', DATE '2025-02-03', 7, 1),
        ('week', DATE '2024-12-03', 7, 1), ('weekly', DATE '2024-11-18', 4, 7),
        ('far', DATE '2025-01-10', 2, 1), ('offers', DATE '2025-02-11', 1, 1)
), nights AS (
    SELECT crawl, first_night + step * unnest(range(nights))::INTEGER AS checkin FROM spans
), probes AS (
    SELECT hotel_id, template, unnest((SELECT list(n) FROM nights n), recursive := true)
    FROM hotels JOIN probe_templates USING (link)
)
SELECT hotel_id, crawl, checkin, checkin + 1 AS checkout,
    row_number() OVER (PARTITION BY hotel_id, crawl ORDER BY checkin)::INTEGER AS seq,
    template.replace('<in>', checkin::VARCHAR).replace('<out>', checkout::VARCHAR) AS url
FROM probes
