"""Stock price series and inflation adjustment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from waypost.functions.numeric import log_scale
from waypost.functions.parsing import finite_or_null
from waypost.functions.temporal import DateLike
from waypost.operators.selection import rename_columns
from waypost.operators.series import adjust_for_inflation, latest_value
from waypost.sources.tables import read_series, read_table, get_table_path

# Maps each price column to its output name. Volume is not a price, so it is never adjusted.
PRICE_COLUMNS = {
    "open_price": "real_open",
    "high_price": "real_high",
    "low_price": "real_low",
    "close_price": "real_close",
    "adjusted_price": "real_adjusted",
}


def prepare_chart_series(
    quotes: DataFrame, price_index: DataFrame | None = None, log: bool = False
) -> DataFrame:
    """Prepare quotes for a chart, optionally adjusting for inflation and adding ``log_close``."""
    if price_index is None:
        prices = quotes.withColumns(
            {name: finite_or_null(name) for name in PRICE_COLUMNS}
        )
    else:
        prices = adjust_for_inflation(
            quotes, price_index, "trade_date", list(PRICE_COLUMNS)
        )
    series = rename_columns(
        prices.select("trade_date", *PRICE_COLUMNS, "volume"), PRICE_COLUMNS
    )
    return series.withColumn("log_close", log_scale("real_close")) if log else series


def price_series(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str = "ZQIDX",
    start: DateLike | None = "2013-01-01",
    end: DateLike | None = None,
    adjust: bool = True,
    log: bool = True,
) -> DataFrame:
    """Return a symbol's prices in a date range, by default inflation-adjusted with a log close."""
    quotes = read_series(spark, get_table_path(data_dir, "prices"), symbol, start, end)
    return prepare_chart_series(
        quotes, read_table(spark, data_dir, "price_index") if adjust else None, log
    )


def prices_inflation_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust all quotes to the price index's latest month and include the adjustment factor."""
    adjusted_df = adjust_for_inflation(
        read_table(spark, data_dir, "prices"),
        read_table(spark, data_dir, "price_index"),
        "trade_date",
        list(PRICE_COLUMNS),
    )
    quotes = adjusted_df.select(
        "symbol", "trade_date", "factor", *PRICE_COLUMNS, "volume"
    )
    return rename_columns(quotes, PRICE_COLUMNS)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's date range, quote count and last known closing price."""
    coverage_aggs = [
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").alias("n_quotes"),
    ]
    prices = read_table(spark, data_dir, "prices")
    latest_df = latest_value(
        prices, "trade_date", "close_price", ["symbol"], coverage_aggs
    )
    return rename_columns(
        latest_df, {"last_time": "close_date", "last_value": "last_close"}
    )
