WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM numbered
), repeated AS (
    FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(words_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND n_dup_lines <= 0.3 * len(lines)
        AND n_symbols <= 0.25 * n_words
        AND len(regexp_extract_all(body, '\p{Lu}')) <= 0.5 * word_chars
        AND len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) <= 0.05 * word_chars
        AND len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) <= 0.3 * n_words
        AND len(list_filter(lines, lambda line: regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]'))) <= 0.9 * len(lines)
        AND len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\s\v]*$')))
            <= greatest(2, 0.3 * len(lines))
        AS kept
FROM texts LEFT JOIN covered USING (doc_id)
