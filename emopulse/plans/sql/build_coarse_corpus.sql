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
)
SELECT * FROM coarse
