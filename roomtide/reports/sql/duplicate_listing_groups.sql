-- uses: normalize_hotels
WITH RECURSIVE photos AS (
    SELECT DISTINCT hotel_id, string_split(split_part(unnest(images), '?', 1), '/')[-1] AS name FROM normalize_hotels
), evidence AS (
    SELECT hotel_id, 'photo' AS kind, name FROM photos QUALIFY count(*) OVER (PARTITION BY name) <= 20
    UNION ALL
    SELECT hotel_id, 'page', regexp_replace(regexp_extract(link, '^[^?#]*'), '\.en-gb\.html$', '.html') FROM hotels
), linked AS (
    SELECT DISTINCT a.hotel_id AS one, b.hotel_id AS other
    FROM evidence a JOIN evidence b USING (kind, name) WHERE name <> ''
), reached AS (
    SELECT hotel_id, hotel_id AS one FROM hotels
    UNION
    SELECT hotel_id, other FROM reached JOIN linked USING (one)
)
SELECT hotel_id, min(one) AS group_id, count(*) AS group_size FROM reached GROUP BY hotel_id
