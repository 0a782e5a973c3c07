-- uses: forward_counts
SELECT hotel_id, checkin, run_date, sum(available)::BIGINT AS available FROM forward_counts GROUP BY ALL
