SELECT * EXCLUDE (symbol, factor), ln(CASE WHEN real_close > 0 THEN real_close END) AS log_close
FROM (${prices_inflation_adjusted})
WHERE symbol = 'ZQIDX' AND trade_date >= '2013-01-01'
