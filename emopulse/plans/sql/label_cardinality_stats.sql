WITH k AS (SELECT coalesce(len(labels), 0) AS k FROM labeled_comments)
SELECT avg(k) AS mean_labels, CAST(quantile_cont(k, 0.5) AS DOUBLE) AS median_labels,
       CAST(min(k) AS INTEGER) AS min_labels, CAST(max(k) AS INTEGER) AS max_labels FROM k
