SELECT CAST(coalesce(len(labels), 0) AS INTEGER) AS n_labels, count(*) AS n_texts
FROM labeled_comments GROUP BY ALL
