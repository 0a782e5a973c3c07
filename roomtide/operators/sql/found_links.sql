WITH tagged AS (
    SELECT fetched_at, page_id,
        regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '<a [^>]*data-testid=.title-link[^>]*>')
            AS tags
    FROM search_pages
    WHERE status = 'ok' AND contains(html, '</html>')
), links AS (
    SELECT fetched_at, page_id, generate_subscripts(tags, 1) AS place,
        regexp_extract(unnest(tags), 'href=["'']([^"''?]*)', 1).replace('&#x27;', '''').replace('&amp;', '&') AS link
    FROM tagged
)
SELECT *, left(link, 255) AS link_key FROM links WHERE link <> ''
