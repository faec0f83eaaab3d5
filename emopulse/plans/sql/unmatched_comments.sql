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
),
raw_comments AS (
    SELECT comment_row, CASE WHEN article_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE article_id END AS article_id, CASE WHEN content IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE content END AS content, CASE WHEN comment_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE comment_date END AS comment_date, CASE WHEN recommend_count IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE recommend_count END AS recommend_count,
           CASE WHEN unrecommend_count IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unrecommend_count END AS unrecommend_count, CASE WHEN section_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE section_code END AS section_code, crawled_at
    FROM news_comments
),
comments AS (
    SELECT comment_row, article_id, content, CASE WHEN regexp_full_match(comment_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_cast(replace(comment_date, 'T', ' ') AS TIMESTAMP) END AS comment_date,
           CAST(trim(recommend_count) AS BIGINT) AS recommend_count,
           CAST(trim(unrecommend_count) AS BIGINT) AS unrecommend_count, crawled_at
    FROM raw_comments
    WHERE comment_row IS NOT NULL AND article_id IS NOT NULL AND content IS NOT NULL AND comment_date IS NOT NULL
      AND recommend_count IS NOT NULL AND unrecommend_count IS NOT NULL AND section_code IS NOT NULL
      AND crawled_at IS NOT NULL
)
SELECT c.comment_row, c.article_id,
       CASE WHEN a.article_id IS NULL THEN 'no_article'
            WHEN c.comment_date IS NULL THEN 'bad_comment_date'
            ELSE 'bad_pub_datetime' END AS reason
FROM comments c LEFT JOIN articles a ON c.article_id = a.article_id
WHERE a.article_id IS NULL OR c.comment_date IS NULL OR a.pub_datetime IS NULL
