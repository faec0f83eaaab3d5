SELECT split, count(*) AS n_rows, avg(length(text)) AS mean_chars,
       avg(coalesce(len(labels), 0)) AS mean_labels
FROM labeled_comments GROUP BY split
