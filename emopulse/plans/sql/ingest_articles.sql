WITH raw_articles AS (
    SELECT article_row, CASE WHEN url IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE url END AS url, CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title, CASE WHEN section_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE section_code END AS section_code, CASE WHEN pub_datetime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE pub_datetime END AS pub_datetime, CASE WHEN press IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE press END AS press
    FROM news_articles
),
usable_articles AS (
    SELECT *, CASE WHEN strpos(url, '/article/') > 0 THEN split_part(split_part(url, '/article/', 2), '?', 1) END AS article_id
    FROM raw_articles
    WHERE article_row IS NOT NULL AND url IS NOT NULL AND title IS NOT NULL AND section_code IS NOT NULL
      AND pub_datetime IS NOT NULL AND press IS NOT NULL
),
first_articles AS (
    SELECT * FROM usable_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY article_row) = 1
),
articles AS (
    SELECT article_row, article_id, url, title, section_code, CASE WHEN regexp_full_match(pub_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(pub_datetime, 'T', ' ') AS TIMESTAMP) END AS pub_datetime, press
    FROM first_articles
)
SELECT * FROM articles
