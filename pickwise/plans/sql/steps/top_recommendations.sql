SELECT * FROM {{recommend}}
