SELECT regexp_replace(lower(trim(room_type, :white_space)), '[' || :white_space || ']+', ' ', 'g') AS room_name,
    count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM daily_snapshots
WHERE room_name <> ''
GROUP BY room_name
QUALIFY row_estimate * 100 >= total_rows
