"""Stage intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.sources import files
from shelfcast.sources.sinks import overwrite_parquet

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.make_temporary_folder(spark, tempfile.gettempdir(), "shelfcast")
    )
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application, or the enclosing scope."""
    return files.make_temporary_folder(
        spark, _scope_folder.get() or _get_checkpoint_root(spark), f"shelfcast-{name}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread staged within the context. Results must be written elsewhere first."""
    with files.temporary_folder(
        spark, _get_checkpoint_root(spark), "shelfcast-scope"
    ) as path:
        token = _scope_folder.set(path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse, so each consumer scans only the data it needs."""
    return overwrite_parquet(df, f"{make_scratch_folder(df.sparkSession, name)}/rows")


def stage_and_observe(
    df: DataFrame, name: str, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Stage a DataFrame and return it with an aggregate computed during the write, avoiding an extra scan."""
    observation = Observation()
    staged_df = stage(df.observe(observation, agg_expr.alias("value")), name)
    return staged_df, observation.get["value"]


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory under the shared folder if it is not already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            files.make_temporary_folder(spark, _get_checkpoint_root(spark), "shelfcast")
        )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``stage``, this preserves its partitions and the row order within them."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()
