SELECT * FROM {{numbered_matches}} WHERE recency <= 50
