-- Each page once, without comments and scripts. Covers the site's usual markup: tables nest one level deep.
SELECT * EXCLUDE (html),
    coalesce(status = 'ok' AND contains(html, '</html>'), false) AS is_complete,
    CASE WHEN is_complete THEN regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g') END AS markup,
    regexp_extract(markup, '(?s)<table[^>]* id=.hprt-table.[^>]*>(.*)', 1) AS from_room_table,
    split_part(regexp_replace(from_room_table, '(?s)<table.*?</table>', '', 'g'), '</table>', 1) AS room_table,
    regexp_extract_all(split_part(room_table, '<tbody>', 2), '(?s)<tr.*?</tr>') AS body_rows
FROM (SELECT DISTINCT * FROM hotel_pages)
