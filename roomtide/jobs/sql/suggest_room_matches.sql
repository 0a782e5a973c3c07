-- DuckDB counts edits in bytes, so each pair of names is first rewritten with one byte per character.
WITH unmatched AS (
    SELECT hotel_id, room_type, count(*) AS row_count
    FROM daily_snapshots ANTI JOIN room_master USING (hotel_id, room_type)
    WHERE coalesce(room_id, 0) = 0 AND room_type IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT hotel_id, u.room_type, room_id, m.room_type AS master_type,
        list_transform([u.room_type, m.room_type], lambda name:
            string_split(regexp_replace(lower(trim(name, :white_space)), '[' || :white_space || ']+', ' ', 'g'), '')
                .list_filter(lambda letter: letter <> '')) AS letters
    FROM unmatched u JOIN room_master m USING (hotel_id)
    WHERE m.room_type IS NOT NULL
), recoded AS (
    SELECT *, list_transform(letters, lambda name: coalesce(array_to_string(
        list_transform(name, lambda letter: chr(list_position(list_sort(list_distinct(flatten(letters))), letter))), ''
    ), '')) AS bytes
    FROM pairs
), nearest AS (
    SELECT hotel_id, room_type, room_id, master_type, levenshtein(bytes[1], bytes[2])::INTEGER AS distance
    FROM recoded
    WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY hotel_id, room_type ORDER BY distance, room_id) = 1
)
FROM unmatched LEFT JOIN nearest USING (hotel_id, room_type)
