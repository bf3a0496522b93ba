WITH usable AS (
    SELECT * FROM price_index WHERE cpi > 0 AND isfinite(cpi)
), factored AS (
    SELECT
        prices.*,
        CASE WHEN date_trunc('month', trade_date) > (SELECT max(index_month) FROM usable) THEN 1
            ELSE (SELECT arg_max(cpi, index_month) FROM usable) / cpi END AS factor
    FROM prices LEFT JOIN usable ON date_trunc('month', trade_date) = index_month
)
SELECT
    symbol, trade_date, factor,
    CASE WHEN isfinite(COLUMNS('(.*)_price')) THEN COLUMNS('(.*)_price') * factor END AS 'real_\1',
    volume
FROM factored
