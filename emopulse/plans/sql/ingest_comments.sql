WITH raw_comments AS (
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
SELECT * FROM comments
