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
    SELECT c.split, c.ID, c.coarse_labels, v.cls_vec FROM coarse c JOIN labeled_vectors v USING (ID)
),
cell AS (
    SELECT v.split, v.ID, x, CASE WHEN list_contains(v.coarse_labels, h.class_id) THEN 1.0 ELSE 0.0 END AS y
    FROM rows v CROSS JOIN emotion_head h, LATERAL (SELECT list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias AS x)
),
per_row AS (
    SELECT split, ID, sum(greatest(x, 0.0) - x * y + ln(1 + exp(-abs(x)))) / 8.0 AS loss FROM cell GROUP BY split, ID
)
SELECT split, count(*) AS n_rows, avg(loss) AS bce FROM per_row GROUP BY split
