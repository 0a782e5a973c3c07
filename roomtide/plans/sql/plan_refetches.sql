-- uses: missing_probes, probe_templates
SELECT hotel_id, crawl, run_date, checkin, checkin + 1 AS checkout, attempts,
    template.replace('<in>', checkin::VARCHAR).replace('<out>', checkout::VARCHAR) AS url
FROM missing_probes JOIN hotels USING (hotel_id) JOIN probe_templates USING (link)
WHERE attempts < 3
