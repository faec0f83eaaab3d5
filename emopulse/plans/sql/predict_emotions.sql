WITH texts AS (
    SELECT comment_row, regexp_replace(content, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS text FROM news_comments
),
kept AS (
    SELECT t.comment_row, t.text, v.cls_vec FROM texts t JOIN comment_vectors v USING (comment_row)
    WHERE t.text IS NOT NULL AND length(t.text) > 0
)
SELECT v.comment_row, v.text, CAST(h.class_id AS INTEGER) AS class_id, ec.class_name, CAST(1.0 / (1.0 + exp(-(list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias))) AS FLOAT) AS probability,
       CAST(1.0 / (1.0 + exp(-(list_dot_product(CAST(v.cls_vec AS DOUBLE[]), h.weights) + h.bias))) AS FLOAT) >= CAST(0.7 AS FLOAT) AS flagged
FROM kept v CROSS JOIN emotion_head h JOIN emotion_classes ec ON ec.class_id = h.class_id
