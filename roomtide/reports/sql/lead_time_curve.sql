-- uses: forward_totals
WITH shares AS (
    SELECT *, available / nullif(max(available) OVER (PARTITION BY hotel_id), 0) AS share FROM forward_totals
)
SELECT coalesce(star, -1) AS star, (checkin - run_date)::INTEGER AS lead_days, count(*) AS observations,
    avg(share) AS mean_share, median(share) AS median_share
FROM shares LEFT JOIN hotels USING (hotel_id)
WHERE share IS NOT NULL
GROUP BY ALL
