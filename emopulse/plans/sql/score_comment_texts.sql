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
),
words AS (
    SELECT comment_row, unnest(string_split(trim(regexp_replace(content, '[^가-힣]+', ' ', 'g')), ' ')) AS word FROM comments
),
cells AS (
    SELECT w.comment_row, i, avg(CAST(v.vec[i] AS DOUBLE)) AS x
    FROM words w JOIN word_vectors v ON v.word = w.word CROSS JOIN range(1, 17) AS r(i) GROUP BY ALL
),
known AS (SELECT comment_row, list(x ORDER BY i) AS vec FROM cells GROUP BY comment_row),
encoded AS (
    SELECT c.comment_row, coalesce(k.vec, list_transform(range(16), lambda i: 0.0::DOUBLE)) AS vec
    FROM comments c LEFT JOIN known k ON k.comment_row = c.comment_row
),
probs AS (
    SELECT e.comment_row, e.vec, h.class_id, ec.class_name_ko,
           CAST(1.0 / (1.0 + exp(-(list_dot_product(e.vec, h.weights) + h.bias))) AS FLOAT) AS p
    FROM encoded e CROSS JOIN emotion_head h JOIN emotion_classes ec ON ec.class_id = h.class_id
),
scored AS (
    SELECT comment_row, CAST(any_value(vec) AS FLOAT[]) AS cls_vec, list(p ORDER BY class_id) AS pred_probs,
           list(class_name_ko ORDER BY class_id) FILTER (WHERE p >= CAST(0.8 AS FLOAT)) AS picked
    FROM probs GROUP BY comment_row
)
SELECT comment_row, cls_vec, pred_probs, CASE WHEN coalesce(len(picked), 0) = 0 THEN ['other'] ELSE picked END AS pred_labels
FROM scored
