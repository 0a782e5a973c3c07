-- uses: page_markup
WITH cells AS (
    SELECT page_id, hotel_id, crawl, run_date, checkin, checkout, fetched_at,
        unnest(body_rows) AS tr, CAST(generate_subscripts(body_rows, 1) - 1 AS INTEGER) AS row_idx
    FROM page_markup
), texts AS (
    SELECT *, list_transform(
        ['hprt-roomtype-icon-link', 'prco-valign-middle-helper', 'bui-u-sr-only'],
        lambda class: nullif(trim(
            regexp_extract(split_part(tr, class, 2), '^[^>]*>([^<]*)', 1)
                .replace('&nbsp;', chr(160)).replace('&quot;', '"').replace('&#x27;', '''').replace('&amp;', '&'),
            :white_space), '')) AS text
    FROM cells
)
SELECT * EXCLUDE (tr, text),
    regexp_matches(tr, '<td[^>]* rowspan=["''][^"'']') AS is_header,
    TRY_CAST(regexp_extract(tr, '<td[^>]* rowspan=["'']([0-9]+)["'']', 1) AS INTEGER) AS rowspan,
    TRY_CAST(regexp_extract(tr, 'data-room-id=["'']([0-9]+)["'']', 1) AS BIGINT) AS room_id,
    text[1] AS room_type, text[2] AS price_text, text[3] AS persons_text,
    TRY_CAST(regexp_replace(price_text, '[^0-9]', '', 'g') AS BIGINT) AS price,
    coalesce(TRY_CAST(regexp_extract_all(
        split_part(regexp_extract(tr, '(?s)hprt-nos-select.*'), '</select>', 1), '<option value=["'']([^"'']*)', 1
    )[-1] AS INTEGER), 0) AS available
FROM texts
