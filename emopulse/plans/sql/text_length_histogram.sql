WITH v AS (SELECT length(text) AS x FROM labeled_comments),
r0 AS (SELECT min(x)::DOUBLE AS lo0, max(x)::DOUBLE AS hi0 FROM v GROUP BY ALL),
r AS (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM r0
),
rw AS (SELECT *, (hi - lo) / 50.0 AS w FROM r),
counts AS (
    SELECT CAST(least(floor((v.x - rw.lo) * 50 / (rw.hi - rw.lo)) + 1, 50) AS INTEGER) AS bin, count(*) AS n
    FROM v JOIN rw ON TRUE GROUP BY ALL
),
grid AS (SELECT lo, w, CAST(unnest(range(1, 50 + 1)) AS INTEGER) AS bin FROM rw)
SELECT g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON c.bin = g.bin
