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
),
enriched AS (
    SELECT c.comment_row, c.article_id, c.content, c.comment_date, c.recommend_count, c.unrecommend_count,
           c.crawled_at, a.article_row, a.url, a.title, a.section_code, a.pub_datetime, a.press,
           CAST(c.comment_date AS DATE) AS comment_day,
           CAST(date_trunc('week', CAST(c.comment_date AS DATE)) AS DATE) AS comment_week,
           strftime(CAST(c.comment_date AS DATE), '%Y-%m') AS comment_month
    FROM comments c JOIN articles a ON c.article_id = a.article_id
    WHERE c.comment_date IS NOT NULL AND a.pub_datetime IS NOT NULL
),
all_rows AS (
    SELECT e.comment_row, e.article_id, e.title, e.section_code, e.comment_day, e.comment_week,
           e.recommend_count, e.unrecommend_count, v.cls_vec, e.crawled_at, e.content
    FROM enriched e JOIN comment_vectors v ON v.comment_row = e.comment_row
),
cells AS (
    SELECT v.comment_row, h.class_id, CAST(1.0 / (1.0 + exp(-(list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias))) AS FLOAT) AS p
    FROM all_rows v CROSS JOIN emotion_head h
),
probs AS (
    SELECT cells.comment_row, list(cells.p ORDER BY cells.class_id) AS pred_probs,
           list(ec.class_name_ko ORDER BY cells.class_id) FILTER (WHERE cells.p >= CAST(0.8 AS FLOAT)) AS picked
    FROM cells JOIN emotion_classes ec ON ec.class_id = cells.class_id
    GROUP BY cells.comment_row
),
scored AS (
    SELECT comment_row, pred_probs,
           CASE WHEN coalesce(len(picked), 0) = 0 THEN ['other'] ELSE picked END AS pred_labels
    FROM probs
),
all_scored AS (
    SELECT r.comment_row, r.article_id, r.title, r.section_code, r.comment_day, r.comment_week,
           r.recommend_count, r.unrecommend_count, s.pred_labels, r.cls_vec, r.crawled_at, r.content
    FROM all_rows r JOIN scored s USING (comment_row)
),
emotional AS (
    SELECT section_code, comment_week AS week_start, CAST(crawled_at AS TIMESTAMP) AS crawled_at,
           list_filter(pred_labels, lambda l: l <> 'other') AS labs
    FROM all_scored WHERE len(list_filter(pred_labels, lambda l: l <> 'other')) > 0
),
mondays AS (
    SELECT CAST(unnest(generate_series(min(week_start) + INTERVAL 7 DAY,
                                       date_trunc('week', greatest(max(crawled_at), CAST(max(week_start) AS TIMESTAMP))) + INTERVAL 14 DAY,
                                       INTERVAL 7 DAY)) AS DATE) AS report
    FROM emotional
),
ratios AS (
    SELECT m.report, e.section_code, e.week_start, ec.class_name AS emotion,
           100.0::DOUBLE * sum(CASE WHEN list_contains(labs, ec.class_name_ko) THEN 1.0::DOUBLE / len(labs) ELSE 0.0::DOUBLE END) / count(*) AS ratio
    FROM mondays m JOIN emotional e ON e.crawled_at < m.report AND e.week_start < m.report CROSS JOIN emotion_classes ec
    GROUP BY ALL HAVING count(*) >= 50
),
reports AS (
    SELECT *, coalesce(abs((ratio - avg(ratio) OVER w) / nullif(stddev_samp(ratio) OVER w, 0)) > 1.959963984540054, false) AS alarm
    FROM ratios WINDOW w AS (PARTITION BY report, section_code, emotion)
)
SELECT section_code, emotion, week_start,
       max(ratio) FILTER (WHERE report = week_start + 7) AS first_ratio,
       coalesce(bool_or(alarm) FILTER (WHERE report = week_start + 7), false) AS first_alarm,
       min(report) FILTER (WHERE alarm) AS alarm_at,
       max(ratio) FILTER (WHERE report = (SELECT max(report) FROM mondays)) AS final_ratio,
       bool_or(alarm) FILTER (WHERE report = (SELECT max(report) FROM mondays)) AS final_alarm
FROM reports GROUP BY ALL
HAVING final_ratio IS NOT NULL
