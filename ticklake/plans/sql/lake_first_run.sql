SELECT * FROM {{market_metrics_daily}}
