SELECT * FROM {{catalogs}}
