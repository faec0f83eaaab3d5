SELECT CAST(min(l) AS INTEGER) AS min_label, CAST(max(l) AS INTEGER) AS max_label,
       count(DISTINCT l) AS n_distinct, count(*) AS n_instances
FROM (SELECT unnest(labels) AS l FROM labeled_comments)
