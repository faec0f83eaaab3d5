SELECT avg(length(text)) AS mean_chars, CAST(quantile_cont(length(text), 0.5) AS DOUBLE) AS median_chars,
       CAST(min(length(text)) AS INTEGER) AS min_chars, CAST(max(length(text)) AS INTEGER) AS max_chars
FROM labeled_comments
