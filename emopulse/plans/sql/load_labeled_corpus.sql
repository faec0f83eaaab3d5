SELECT ID, split, text, labels FROM labeled_comments
