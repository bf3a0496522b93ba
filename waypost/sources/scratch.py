"""Scratch storage in the cluster's shared checkpoint directory.

Data stored here survives executor loss. Each application uses its own new subdirectory, which is
deleted when the application exits. Use a `Workspace` to delete tables earlier.
"""

import tempfile
import uuid
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from waypost.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_scratch_dirs: dict[tuple[str, str], str] = {}
_active_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


class Workspace:
    """Context manager that deletes the tables materialized in its scope on exit.

    Any DataFrame used after the block must therefore be materialized with `keep`.
    """

    def __enter__(self) -> "Workspace":
        self.tables: list[tuple[Folder, str]] = []
        self._enclosing = _active_workspace.get()
        _active_workspace.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _active_workspace.set(self._enclosing)
        for folder, name in self.tables:
            folder.remove(name)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a table scoped to the enclosing workspace, or to the application if none."""
        return _store(df, self._enclosing)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can read and write."""
    root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_scratch_dirs:
        folder = Folder(spark, f"{root}/waypost-{uuid.uuid4().hex}")
        folder.create_temporary()
        _application_scratch_dirs[key] = folder.path
    return f"{_application_scratch_dirs[key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, pins nondeterministic values, and gives the planner an actual size:
    it broadcasts the table in a join only if the files are below the session's broadcast threshold.
    """
    return _store(df, _active_workspace.get())


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(f"_{index}") for index, aggregate in enumerate(aggregates)
    ]
    return materialize(df.observe(observation, *metric_exprs)), list(
        observation.get.values()
    )


def _store(df: DataFrame, workspace: Workspace | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    if workspace is not None:
        parent_dir, _, name = path.rpartition("/")
        workspace.tables.append((Folder(spark, parent_dir), name))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
