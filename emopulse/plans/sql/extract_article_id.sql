SELECT article_row, url, CASE WHEN strpos(url, '/article/') > 0 THEN split_part(split_part(url, '/article/', 2), '?', 1) END AS article_id FROM news_articles
