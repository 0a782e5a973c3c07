-- uses: extract_hotel_fields
WITH parts AS (
    SELECT page_id, hotel_id, string_split(address, ', ') AS given,
        CASE WHEN len(given) >= 3 THEN given ELSE ['', '', ''] END AS pieces
    FROM extract_hotel_fields
    WHERE address IS NOT NULL
)
SELECT page_id, hotel_id, array_to_string(pieces[:-3], ', ') AS street,
    regexp_extract(pieces[-2], '^([^ ]*[0-9][^ ]*) ', 1) AS postcode,
    regexp_replace(pieces[-2], '^[^ ]*[0-9][^ ]* ', '') AS city, pieces[-1] AS country
FROM parts
