-- uses: extract_hotel_fields, classify_property_types
WITH source AS (
    SELECT f.*, t.property_type, string_split(address, ', ') AS pieces
    FROM extract_hotel_fields f JOIN classify_property_types t USING (page_id) JOIN page_markup p USING (page_id)
    WHERE description IS NOT NULL AND address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.hotel_id ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT hotel_id, title, description, star, address, city, country, coordinates, score, images, property_type,
    review_count, false AS updated
FROM hotels ANTI JOIN source USING (hotel_id)
UNION ALL
SELECT hotel_id, title, description, star, address,
    CASE WHEN len(pieces) >= 3 THEN substr(pieces[-2], strpos(pieces[-2], ' ') + 1) ELSE '' END,
    CASE WHEN len(pieces) >= 3 THEN pieces[-1] ELSE '' END,
    coordinates, score, coalesce(array_to_string(images, ','), ''), property_type, review_count, true
FROM source SEMI JOIN hotels USING (hotel_id)
