WITH parts AS (
    SELECT hotel_id, images, replace(trim(score, :white_space), ',', '.') AS score_text,
        list_transform(string_split(coordinates, ','), lambda part: CASE
            WHEN regexp_full_match(trim(part, :white_space), '-?[0-9]+(\.[0-9]+)?')
                THEN trim(part, :white_space)::DOUBLE
        END) AS pair,
        len(pair) = 2 AND abs(pair[1]) <= 90 AND abs(pair[2]) <= 180 AND (pair[1] <> 0 OR pair[2] <> 0) AS is_place
    FROM hotels
)
SELECT hotel_id, CASE WHEN is_place THEN pair[1] END AS latitude, CASE WHEN is_place THEN pair[2] END AS longitude,
    CASE WHEN regexp_full_match(score_text, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(score_text AS DOUBLE) BETWEEN 0 AND 10
        THEN score_text::DOUBLE END AS score,
    list_filter(list_transform(
        CASE WHEN starts_with(images, '[') THEN regexp_extract_all(images, '''([^'']*)''', 1)
            ELSE string_split(coalesce(images, ''), ',') END,
        lambda entry: trim(entry, :white_space)), lambda entry: entry <> '') AS images
FROM parts
