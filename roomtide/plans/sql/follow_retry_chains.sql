-- uses: page_states
WITH RECURSIVE probes AS (
    SELECT *, (checkout - checkin)::INTEGER AS nights FROM page_states
    WHERE crawl IN ('daily', 'master', 'week', 'weekly', 'far')
    QUALIFY row_number() OVER (
        PARTITION BY hotel_id, crawl, run_date, checkin, checkout ORDER BY fetched_at DESC, page_id DESC) = 1
), steps AS (
    SELECT *, 0 AS hops FROM probes WHERE nights = 1
    UNION ALL
    SELECT p.*, hops + 1
    FROM steps s JOIN probes p USING (hotel_id, crawl, run_date, checkin)
    WHERE s.min_nights > s.nights AND p.nights = s.min_nights
)
SELECT hotel_id, crawl, run_date, checkin, hops, page_id AS final_page_id, nights AS final_nights, state AS final_state
FROM steps
QUALIFY hops = max(hops) OVER (PARTITION BY hotel_id, crawl, run_date, checkin)
