-- uses: page_claims
-- On a new store, where no job has run.
SELECT job, run_date, count(*) AS delivered, 0::BIGINT AS recorded, count(*) FILTER (is_due) AS pending,
    count(*) FILTER (NOT is_due) AS held_back, 0::BIGINT AS rotated, min(fetched_at) FILTER (is_due) AS oldest_pending
FROM page_claims
GROUP BY job, run_date
