WITH RECURSIVE seen AS (
    SELECT hotel_id, room_id, min(checkin) AS first_seen, max(checkin) AS last_seen, list(DISTINCT room_type) AS names
    FROM daily_snapshots
    WHERE available_rooms > 0 AND room_id <> 0 AND room_type <> ''
    GROUP BY ALL
), linked AS (
    SELECT hotel_id, a.room_id AS one, b.room_id AS other
    FROM seen a JOIN seen b USING (hotel_id)
    WHERE list_has_any(a.names, b.names) AND (a.last_seen < b.first_seen OR b.last_seen < a.first_seen)
), reached AS (
    SELECT hotel_id, room_id, first_seen, last_seen, room_id AS one FROM seen
    UNION
    SELECT hotel_id, room_id, first_seen, last_seen, other FROM reached JOIN linked USING (hotel_id, one)
)
SELECT hotel_id, room_id, first_seen, last_seen, min(one) AS lineage_id, count(*) AS lineage_size
FROM reached GROUP BY ALL
