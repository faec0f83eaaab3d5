SELECT ec.class_name AS "group", CAST(ec.class_id AS INTEGER) AS class_id,
       count(f.fine_id) AS n_fine, coalesce(list_sort(list(f.fine_id) FILTER (WHERE f.fine_id IS NOT NULL)), []) AS fine_ids
FROM emotion_classes ec LEFT JOIN fine_labels f ON f.coarse_id = ec.class_id
GROUP BY ec.class_name, ec.class_id
UNION ALL
SELECT g."group", CAST(NULL AS INTEGER) AS class_id, count(f.fine_id) AS n_fine,
       coalesce(list_sort(list(f.fine_id) FILTER (WHERE f.fine_id IS NOT NULL)), []) AS fine_ids
FROM (VALUES ('mapped'), ('excluded'), ('unmapped')) g("group")
LEFT JOIN fine_labels f ON (g."group" = 'mapped' AND f.coarse_id IN (SELECT class_id FROM emotion_classes))
                        OR (g."group" = 'excluded' AND f.coarse_id = -1)
                        OR (g."group" = 'unmapped' AND f.coarse_id IS NULL)
GROUP BY g."group"
