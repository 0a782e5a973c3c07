-- uses: page_states
SELECT page_id, hotel_id, crawl, state, min_nights FROM page_states
