SELECT * FROM {{lake_refresh}}
