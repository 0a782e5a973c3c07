-- uses: page_markup
WITH notices AS (
    SELECT *, trim(regexp_extract(markup, 'bui-alert__title[^>]*>([^<]*)', 1), :white_space) AS alert,
        TRY_CAST(CASE
            WHEN contains(alert, 'is a minimum length of stay of') THEN regexp_split_to_array(alert, '\s+')[-2]
            ELSE regexp_extract(regexp_extract_all(room_table, '<th(?: [^>]*)?>([^<]*)', 1)[3], '[0-9]+')
        END AS INTEGER) AS stated_nights
    FROM page_markup
)
SELECT page_id, hotel_id, crawl, run_date, link, checkin, checkout, fetched_at, is_complete,
    CASE
        WHEN status <> 'ok' THEN 'failed'
        WHEN NOT is_complete THEN 'broken'
        WHEN len(body_rows) > 0 THEN 'rooms'
        WHEN contains(markup, 'this_hotel_is_not_bookable') THEN 'not_bookable'
        WHEN stated_nights BETWEEN 1 AND 9999 THEN 'min_stay'
        WHEN alert <> '' THEN 'other_alert'
        ELSE 'empty'
    END AS state,
    CASE WHEN state = 'min_stay' THEN stated_nights END AS min_nights
FROM notices
