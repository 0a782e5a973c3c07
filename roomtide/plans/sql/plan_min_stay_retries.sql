-- uses: page_states, probe_templates
WITH demanded AS (
    SELECT hotel_id, crawl, run_date, checkin, checkin + min_nights AS checkout, page_id, link
    FROM page_states
    WHERE state = 'min_stay' AND crawl IN ('daily', 'master', 'week', 'weekly', 'far')
)
SELECT d.* EXCLUDE (link), template.replace('<in>', checkin::VARCHAR).replace('<out>', checkout::VARCHAR) AS url
FROM demanded d JOIN probe_templates USING (link)
    ANTI JOIN hotel_pages USING (hotel_id, crawl, run_date, checkin, checkout)
QUALIFY row_number() OVER (PARTITION BY hotel_id, crawl, run_date, checkin, checkout ORDER BY page_id) = 1
