WITH inst AS (
    SELECT CASE split WHEN 'train' THEN 0 WHEN 'validation' THEN 1 WHEN 'test' THEN 2 ELSE 3 END AS s, ID, unnest(labels) AS fine_id, generate_subscripts(labels, 1) AS pos
    FROM labeled_comments
),
counts AS (
    SELECT fine_id, count(*) AS n, min({'s': s, 'id': ID, 'p': pos}) AS first_seen FROM inst GROUP BY fine_id
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_seen) AS INTEGER) AS rank, CAST(c.fine_id AS INTEGER) AS fine_id,
       f.fine_name, n, 100.0::DOUBLE * n / (SELECT sum(n) FROM counts) AS pct
FROM counts c LEFT JOIN fine_labels f ON f.fine_id = c.fine_id
QUALIFY rank <= 10
