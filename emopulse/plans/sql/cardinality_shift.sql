WITH v AS (SELECT 'fine' AS stage, coalesce(len(labels), 0) AS x FROM labeled_comments
    UNION ALL
    SELECT 'coarse', len(coarse_labels) FROM (WITH lookup AS (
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
) SELECT * FROM coarse)),
r0 AS (SELECT stage, min(x)::DOUBLE AS lo0, max(x)::DOUBLE AS hi0 FROM v GROUP BY ALL),
r AS (
    SELECT stage, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM r0
),
rw AS (SELECT *, (hi - lo) / 20.0 AS w FROM r),
counts AS (
    SELECT v.stage, CAST(least(floor((v.x - rw.lo) * 20 / (rw.hi - rw.lo)) + 1, 20) AS INTEGER) AS bin, count(*) AS n
    FROM v JOIN rw ON rw.stage = v.stage AND TRUE GROUP BY ALL
),
grid AS (SELECT stage, lo, w, CAST(unnest(range(1, 20 + 1)) AS INTEGER) AS bin FROM rw)
SELECT g.stage, g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON c.stage = g.stage AND c.bin = g.bin
