-- The address to fetch for every link, with <in> and <out> in place of the dates.
WITH links AS (
    SELECT link FROM hotels WHERE link IS NOT NULL UNION SELECT link FROM hotel_pages
), ours(place, name, value) AS (
    VALUES (1, 'group_adults', '1'), (2, 'no_rooms', '1'), (3, 'group_children', '0'),
        (4, 'checkin', '<in>'), (5, 'checkout', '<out>'), (6, 'selected_currency', 'USD')
), given AS (
    SELECT link, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
    FROM (SELECT link, string_split(regexp_extract(split_part(link, '#', 1), '(?s)\?(.*)', 1), '&') AS pairs FROM links)
), listed AS (
    SELECT link, split_part(pair, '=', 1) AS name, pair, [0, place] AS place
    FROM given WHERE length(pair) > length(name) + 1
    UNION ALL
    SELECT link, unnest((SELECT list(name ORDER BY place) FROM ours)), NULL, [1, unnest(range(6))] FROM links
), merged AS (
    SELECT link, coalesce(name || '=' || value, pair) AS pair, listed.place
    FROM listed LEFT JOIN ours USING (name)
    QUALIFY value IS NULL OR row_number() OVER (PARTITION BY link, name ORDER BY listed.place) = 1
)
SELECT link, split_part(split_part(link, '#', 1), '?', 1) || '?' || string_agg(pair, '&' ORDER BY place)
    || regexp_extract(link, '(?s)#.+') AS template
FROM merged
GROUP BY link
