WITH closes AS (
    SELECT symbol, trade_date AS close_date, close_price AS last_close
    FROM prices
    WHERE isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, close_price DESC) = 1
)
SELECT
    symbol,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date,
    count(*) AS n_quotes,
    close_date, last_close
FROM prices LEFT JOIN closes USING (symbol)
GROUP BY ALL
