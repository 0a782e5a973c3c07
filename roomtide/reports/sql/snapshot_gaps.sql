-- uses: readings
WITH spans AS (
    SELECT hotel_id, room_id, min(checkin) AS first_day, (SELECT max(checkin) FROM daily_snapshots) AS final_day
    FROM readings SEMI JOIN (FROM room_master WHERE active) USING (hotel_id, room_id)
    GROUP BY hotel_id, room_id
), due AS (
    SELECT *, first_day + unnest(range(final_day - first_day + 1))::INTEGER AS checkin FROM spans
), missing AS (
    SELECT *, checkin - row_number() OVER (PARTITION BY hotel_id, room_id ORDER BY checkin)::INTEGER AS gap
    FROM due ANTI JOIN readings USING (hotel_id, room_id, checkin)
)
SELECT hotel_id, room_id, min(checkin) AS gap_start, max(checkin) AS gap_end, count(*)::INTEGER AS missing_days,
    bool_or(checkin = final_day) AS is_open
FROM missing
GROUP BY hotel_id, room_id, gap
