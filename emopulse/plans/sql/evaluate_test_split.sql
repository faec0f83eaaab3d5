WITH lookup AS (
    SELECT (SELECT map_from_entries(list({'k': fine_id, 'v': coarse_id})) FROM fine_labels) AS to_coarse,
           (SELECT map_from_entries(list({'k': fine_id, 'v': fine_name})) FROM fine_labels) AS fine_name_of,
           (SELECT map_from_entries(list({'k': class_id, 'v': class_name})) FROM emotion_classes) AS class_name_of
),
coarse_of AS (
    SELECT lc.ID,
           list_sort(list_distinct(list_filter(
               list_transform(lc.labels, lambda x: lookup.to_coarse[x]),
               lambda c: c IS NOT NULL AND c >= 0))) AS coarse_labels
    FROM labeled_comments lc, lookup
),
coarse AS (
    SELECT lc.split, lc.ID, lc.text, lc.labels AS original_labels, c.coarse_labels
    FROM labeled_comments lc JOIN coarse_of c USING (ID)
    WHERE len(c.coarse_labels) > 0
),
rows AS (
    SELECT c.ID, c.coarse_labels, v.cls_vec FROM coarse c JOIN labeled_vectors v USING (ID) WHERE c.split = 'test'
),
cell AS (
    SELECT v.ID, h.class_id, CAST(1.0 / (1.0 + exp(-(list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias))) AS FLOAT) >= CAST(0.5 AS FLOAT) AS p,
           list_contains(v.coarse_labels, h.class_id) AS t
    FROM rows v CROSS JOIN emotion_head h
),
per_row AS (
    SELECT ID, sum(CASE WHEN p AND t THEN 1 ELSE 0 END) AS both_, sum(CASE WHEN p THEN 1 ELSE 0 END) AS np,
           sum(CASE WHEN t THEN 1 ELSE 0 END) AS nt, sum(CASE WHEN p <> t THEN 1 ELSE 0 END) AS wrong
    FROM cell GROUP BY ID
),
per_class AS (
    SELECT h.class_id,
           coalesce(sum(CASE WHEN c.p AND c.t THEN 1 ELSE 0 END), 0) AS tp,
           coalesce(sum(CASE WHEN c.p AND NOT c.t THEN 1 ELSE 0 END), 0) AS fp,
           coalesce(sum(CASE WHEN NOT c.p AND c.t THEN 1 ELSE 0 END), 0) AS fn
    FROM emotion_head h LEFT JOIN cell c ON c.class_id = h.class_id GROUP BY h.class_id
),
class_metrics AS (
    SELECT class_id, tp, fp, fn,
           coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
           coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall, tp + fn AS support
    FROM per_class
),
class_report AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM class_metrics
),
totals AS (SELECT sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn, sum(support) AS support FROM class_report),
micro AS (
    SELECT coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
           coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall, support FROM totals
),
averages AS (
    SELECT 'micro' AS average, precision, recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, support FROM micro
    UNION ALL
    SELECT 'macro', avg(precision), avg(recall), avg(f1), sum(support) FROM class_report
    UNION ALL
    SELECT 'weighted', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
           coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
           coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support) FROM class_report
    UNION ALL
    SELECT 'samples',
           coalesce((SELECT avg(coalesce(both_::DOUBLE / nullif(np, 0), 0.0)) FROM per_row), 0.0),
           coalesce((SELECT avg(coalesce(both_::DOUBLE / nullif(nt, 0), 0.0)) FROM per_row), 0.0),
           coalesce((SELECT avg(coalesce(2.0 * both_ / nullif(np + nt, 0), 0.0)) FROM per_row), 0.0),
           (SELECT support FROM totals)
)
SELECT (SELECT count(*) FROM per_row) AS n_rows,
       (SELECT coalesce(sum(wrong)::DOUBLE / nullif(count(*) * 8, 0), 0.0) FROM per_row) AS hamming,
       (SELECT coalesce(avg(coalesce(both_::DOUBLE / nullif(np + nt - both_, 0), 0.0)), 0.0) FROM per_row) AS jaccard,
       (SELECT f1 FROM averages WHERE average = 'micro') AS micro_f1,
       (SELECT f1 FROM averages WHERE average = 'macro') AS macro_f1,
       (SELECT f1 FROM averages WHERE average = 'weighted') AS weighted_f1,
       (SELECT f1 FROM averages WHERE average = 'samples') AS samples_f1
