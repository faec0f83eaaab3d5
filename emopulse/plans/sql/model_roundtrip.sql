SELECT class_id, weights, bias FROM emotion_head
