-- uses: page_markup
WITH texts AS (
    SELECT page_id, hotel_id, markup, list_transform([
        regexp_extract(markup, 'pp-header__title[^>]*>([^<]*)', 1),
        regexp_extract(markup, 'b3efd73f69[^>]*>([^<]*)', 1),
        regexp_extract(markup, 'f17adf7576[^>]*>([^<]*)', 1),
        regexp_extract(markup, 'd86cee9b25[^>]*>([^<]*)', 1),
        regexp_extract_all(markup, 'bui_breadcrumb__link[^>]*>([^<]*)', 1)[3],
        regexp_extract_all(regexp_extract(markup, '(?s)js--hp-gallery-scorecard.*?</a>'), '<div[^>]*>([^<]*)', 1)[-1]
    ], lambda raw: nullif(trim(
        replace(raw, '&nbsp;', chr(160)).replace('&quot;', '"').replace('&#x27;', '''').replace('&amp;', '&'),
        :white_space), '')) AS text
    FROM page_markup
    WHERE crawl = 'details' AND is_complete
)
SELECT page_id, hotel_id, text[1] AS title, text[2] AS description, text[3] AS address, text[4] AS score,
    text[5] AS breadcrumb,
    len(regexp_extract_all(
        regexp_extract(markup, 'rating-stars.>(?:<span><span>[^<]*</span></span>)*'), '<span><span>'))::INTEGER AS star,
    regexp_extract_all(markup, 'data-atlas-latlng=["'']([^"'']*)', 1)[1] AS coordinates,
    regexp_extract_all(markup, '<picture>(?:<source[^>]*>)*<img[^>]* src=["'']([^"'']*)', 1)
        .list_filter(lambda url: contains(url, 'https://img.stays.example/photos/'))
        .list_transform(lambda url: regexp_replace(replace(url, '&amp;', '&'), 'max300|max1024x768', 'max500',
            'g')) AS images,
    TRY_CAST(replace(regexp_extract(text[6], '([0-9,]+) \S+$', 1), ',', '') AS INTEGER) AS review_count
FROM texts
