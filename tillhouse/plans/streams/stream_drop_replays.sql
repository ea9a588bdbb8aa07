SELECT DISTINCT * FROM raw_returns
