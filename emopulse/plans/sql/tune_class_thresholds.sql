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
cells AS (
    SELECT c.split, h.class_id, CAST(1.0 / (1.0 + exp(-(list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias))) AS FLOAT) AS p,
           list_contains(c.coarse_labels, h.class_id) AS t
    FROM coarse c JOIN labeled_vectors v USING (ID) CROSS JOIN emotion_head h
),
candidates AS (SELECT DISTINCT class_id, p AS threshold FROM cells WHERE split = 'validation'),
judged AS (
    SELECT k.class_id, k.threshold,
           coalesce(2.0::DOUBLE * count(*) FILTER (WHERE c.t AND c.p >= k.threshold)
                    / nullif(count(*) FILTER (WHERE c.t) + count(*) FILTER (WHERE c.p >= k.threshold), 0), 0.0) AS f1
    FROM candidates k JOIN cells c ON c.class_id = k.class_id AND c.split = 'validation' GROUP BY ALL
),
best AS (SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY f1 DESC, threshold DESC) = 1),
chosen AS (
    SELECT e.class_id, e.class_name, coalesce(b.threshold, CAST(0.5 AS FLOAT)) AS threshold, coalesce(b.f1, 0.0) AS val_f1
    FROM emotion_classes e LEFT JOIN best b USING (class_id)
)
SELECT k.class_id, k.class_name, k.threshold, k.val_f1,
       coalesce(2.0::DOUBLE * count(*) FILTER (WHERE c.t AND c.p >= k.threshold)
                / nullif(count(*) FILTER (WHERE c.t) + count(*) FILTER (WHERE c.p >= k.threshold), 0), 0.0) AS test_f1,
       coalesce(2.0::DOUBLE * count(*) FILTER (WHERE c.t AND c.p >= 0.5)
                / nullif(count(*) FILTER (WHERE c.t) + count(*) FILTER (WHERE c.p >= 0.5), 0), 0.0) AS test_f1_default
FROM chosen k LEFT JOIN cells c ON c.class_id = k.class_id AND c.split = 'test' GROUP BY ALL
