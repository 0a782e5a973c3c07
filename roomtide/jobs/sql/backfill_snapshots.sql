-- uses: room_stats
WITH nights AS (
    SELECT *, DATE '2024-10-27' + unnest(range(12))::INTEGER AS checkin FROM room_stats
), draws AS (
    SELECT *, checkin + 1 AS checkout,
        ('0x' || md5(concat_ws('|', hotel_id, room_id, checkin, 0))[:8])::BIGINT / 2 ** 32 AS uniform,
        list_transform([2 * uniform - 1, -1, 1], lambda step:
            least(greatest(round_even(avg_available + step * variation, 0), 0), coalesce(max_available, 0))::INTEGER
        ) AS counts
    FROM nights
), stored AS (
    FROM daily_snapshots
    QUALIFY row_number() OVER (PARTITION BY hotel_id, room_id, checkin, checkout ORDER BY created_at DESC, id DESC) = 1
)
SELECT hotel_id, room_id, checkin, checkout,
    CASE WHEN id IS NULL THEN d.room_type ELSE s.room_type END AS room_type,
    CASE WHEN id IS NULL THEN d.price ELSE s.price END AS price,
    counts[1] AS available_rooms, counts[2] AS lowest, counts[3] AS highest,
    CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM draws d LEFT JOIN stored s USING (hotel_id, room_id, checkin, checkout)
