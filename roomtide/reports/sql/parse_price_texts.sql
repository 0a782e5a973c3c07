-- uses: page_rows
SELECT price_text, row_count, price AS all_digits,
    TRY_CAST(regexp_extract(price_text, '[0-9]+') AS BIGINT) AS first_number,
    TRY_CAST(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DECIMAL(12, 2)) AS decimal_price,
    coalesce(all_digits = decimal_price, false) AS digits_agree
FROM (SELECT price_text, price, count(*) AS row_count FROM page_rows WHERE price_text IS NOT NULL GROUP BY ALL)
