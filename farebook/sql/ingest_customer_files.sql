SELECT * FROM {{_landed_customers}} c
