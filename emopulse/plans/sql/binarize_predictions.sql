WITH vec_rows AS (
    SELECT v.comment_row, v.cls_vec FROM comment_vectors v JOIN news_comments c ON c.comment_row = v.comment_row
),
cells AS (
    SELECT v.comment_row, h.class_id, CAST(1.0 / (1.0 + exp(-(list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias))) AS FLOAT) AS p
    FROM vec_rows v CROSS JOIN emotion_head h
),
probs AS (
    SELECT cells.comment_row, list(cells.p ORDER BY cells.class_id) AS pred_probs,
           list(ec.class_name_ko ORDER BY cells.class_id) FILTER (WHERE cells.p >= CAST(0.8 AS FLOAT)) AS picked
    FROM cells JOIN emotion_classes ec ON ec.class_id = cells.class_id
    GROUP BY cells.comment_row
),
scored AS (
    SELECT comment_row, pred_probs,
           CASE WHEN coalesce(len(picked), 0) = 0 THEN ['other'] ELSE picked END AS pred_labels
    FROM probs
)
SELECT comment_row, list_transform(pred_probs, lambda p: CASE WHEN p >= CAST(0.5 AS FLOAT) THEN 1 ELSE 0 END) AS pred_flags
FROM scored
