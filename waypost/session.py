"""SparkSession builder with default settings tuned for these jobs.

The jobs also run on an externally created session: they leave its configuration unchanged, and
their results do not depend on its time zone or ANSI mode.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "waypost",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, ``spark-submit`` determines it.

    An active session keeps its existing configuration, except for the overrides in `settings`.
    """
    defaults = {} if SparkSession.getActiveSession() else DEFAULT_SETTINGS
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the DataFrame bound to a cloned session with the given configuration overrides.

    Queries derived from the result run with those overrides. The caller's session is unaffected.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    view_name = f"waypost_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
