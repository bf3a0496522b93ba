"""Score a stream of flights with a delay prediction model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waypost.operators.regression import regression_metrics
from waypost.plans.delay_models import forecast, train_forecast
from waypost.plans.flights import LABEL
from waypost.sources.scratch import new_scratch_path
from waypost.sources.tables import (
    BATCH_BYTES,
    read_parquet_stream,
    read_table,
    get_table_path,
)
from waypost.sources.versions import VersionedFolder
from waypost.streaming import running

_ERROR_COLUMNS = f"flight_date date, {LABEL} double, prediction double"


def start_scoring(
    flights: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start appending a saved model's forecast of each raw flight to ``<folder>/predictions``."""
    writer = forecast(flights, model_dir).writeStream.format("parquet")
    return running.start(
        writer.option("path", f"{output_dir}/predictions"), output_dir, every
    )


def compute_daily_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Evaluate the predictions written so far against the actual delays, per flight date."""
    predictions = spark.read.schema(_ERROR_COLUMNS).parquet(f"{output_dir}/predictions")
    return regression_metrics(predictions, LABEL, by=["flight_date"]).selectExpr(
        "flight_date",
        "n_rows AS n_flights",
        "mean_label AS mean_delay",
        "mean_prediction",
        "rmse",
    )


def stream_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Train a linear model on earlier flights, score a stream and return daily error metrics.

    A resumed run reuses the model saved by the first run.
    """
    job_dir = output_dir or new_scratch_path(spark, "scoring")
    flights = read_table(spark, data_dir, "flights", spread=True)
    model_dir = f"{job_dir}/model"
    if VersionedFolder(spark, model_dir).next_number() == 1:
        train_forecast("linear", flights, model_dir)
    source_path = get_table_path(data_dir, "flights")
    stream = read_parquet_stream(spark, source_path, flights.schema, bytes_per_batch)
    running.await_query(start_scoring(stream, model_dir, job_dir))
    return compute_daily_errors(spark, job_dir)
