WITH pieces AS (
    SELECT hotel_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM (
        SELECT hotel_id,
            string_split(regexp_extract(split_part(link, '#', 1), '\?(.*)', 1).replace('+', ' '), '&') AS pairs
        FROM hotels)
)
SELECT hotel_id, url_decode(split_part(pair, '=', 1)) AS param_name,
    url_decode(regexp_extract(arg_min(pair, place), '=(.*)', 1)) AS param_value, count(*)::INTEGER AS occurrences
FROM pieces
WHERE regexp_matches(pair, '=.')
GROUP BY hotel_id, param_name
