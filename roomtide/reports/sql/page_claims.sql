SELECT DISTINCT job, run_date, page_id, fetched_at,
    job != 'current_availability' OR hotel_id IN (SELECT hotel_id FROM hotels) AS is_due
FROM hotel_pages JOIN (
    VALUES ('take_daily_snapshot', 'daily'), ('take_month_snapshot', 'month'), ('current_availability', 'tonight'),
        ('append_room_peaks', 'week'), ('merge_room_offers', 'offers'), ('accumulate_offer_maxima', 'offers'),
        ('cascade_delete_hotels', '%')
) AS readers(job, crawls) ON crawl LIKE crawls
