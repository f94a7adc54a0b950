SELECT * FROM {{_landed_sales}} s
