"""County choropleth map data based on population shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from waypost.operators.binning import add_shade_buckets
from waypost.operators.selection import select_measure
from waypost.sources.tables import read_table

# Map menu label -> source column.
MEASURES = {
    "Percent White": "white",
    "Percent Black": "black",
    "Percent Hispanic": "hispanic",
    "Percent Asian": "asian",
}


def county_shading(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str | None = None,
    lo: float = 0,
    hi: float = 100,
) -> DataFrame:
    """Return each county's shade bucket (1 to 100) for one population measure or for all four."""
    counties = read_table(spark, data_dir, "counties")
    shares = select_measure(counties, ["county_id"], MEASURES, measure)
    return add_shade_buckets(shares, "value", lo, hi, by=["measure"]).drop("value")


def county_shading_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "Percent White",
    lo: float = 40,
    hi: float = 90,
) -> DataFrame:
    """Return each county's shade bucket, scaled per state within the range `lo` to `hi`."""
    state = substring_index("county_name", ",", 1)
    counties = read_table(spark, data_dir, "counties").withColumn("state_name", state)
    shares = select_measure(counties, ["county_id", "state_name"], MEASURES, measure)
    return add_shade_buckets(shares, "value", lo, hi, by=["state_name"]).drop(
        "measure", "value"
    )
