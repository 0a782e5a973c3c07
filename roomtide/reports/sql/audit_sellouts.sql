-- uses: daily_pages, page_rows, page_markup
WITH audited AS (
    SELECT d.*,
        trim(regexp_extract(markup, 'pp-header__title[^>]*>([^<]*)', 1).replace('&nbsp;', ' '), :white_space) AS title
    FROM daily_pages d JOIN page_markup USING (page_id)
    WHERE state <> 'rooms'
), witnesses AS (
    SELECT page_id, hotel_id, checkin, fetched_at, free
    FROM page_markup JOIN (SELECT page_id, sum(available)::BIGINT AS free FROM page_rows WHERE is_header GROUP BY ALL)
        USING (page_id)
    WHERE free > 0
)
SELECT a.page_id, a.hotel_id, a.checkin,
    CASE WHEN state = 'not_bookable' THEN 'closed' WHEN title = '' THEN 'blank'
        WHEN free > 0 THEN 'disputed' ELSE 'plausible' END AS verdict,
    w.page_id AS witness_page_id, free AS witness_available
FROM audited a LEFT JOIN witnesses w ON a.hotel_id = w.hotel_id AND a.checkin = w.checkin
    AND w.fetched_at BETWEEN a.fetched_at - INTERVAL 24 HOURS AND a.fetched_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY a.page_id ORDER BY abs(epoch_us(w.fetched_at) - epoch_us(a.fetched_at)), w.page_id DESC) = 1
