WITH pages AS (
    SELECT DISTINCT trim(line_text, :white_space) AS search_filter, unnest(range(1, 1000, 25))::INTEGER AS result_offset
    FROM list_lines
    WHERE list_name = 'filters'
)
SELECT *, 'https://www.stays.example/searchresults.en-gb.html?nflt=' || replace(url_encode(search_filter), '%2F', '/')
    || '&offset=' || result_offset AS url
FROM pages
WHERE search_filter <> ''
