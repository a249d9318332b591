"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage and outlives any executor. It also has a measured size, which is what
Spark checks before it broadcasts one side of a join; larger sides are shuffled. The library
therefore needs no broadcast hints.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from touchline.session import is_local_mode
from touchline.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


@cache
def _create_session_dir(spark: SparkSession, shared: str) -> str:
    """Create the session's scratch directory, which is deleted when the JVM exits."""
    session_dir = f"{shared}/touchline-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, session_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return session_dir


def _get_scratch_root(spark: SparkSession) -> str:
    return _scope.get() or _create_session_dir(spark, get_checkpoint_dir(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path with the lifetime of the current scope, if any, or of the session."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), session: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, using `session` if given."""
    spark = session or df.sparkSession
    path = new_scratch_path(spark, "table")
    files.write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df`, collecting the row `count` and the given metrics in the same pass.

    An empty result is returned with `limit(0)`, so the optimizer can prune downstream work.
    """
    observation = Observation()
    metric_exprs = [
        expr.alias(name) for name, expr in (metrics | {"count": count("*")}).items()
    ]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    metric_values = observation.get
    return (
        materialized_df if metric_values["count"] else materialized_df.limit(0)
    ), metric_values


class CountedDataFrame(NamedTuple):
    """A DataFrame with its precomputed row count."""

    rows: DataFrame
    size: int


def materialize_with_count(df: DataFrame) -> CountedDataFrame:
    """Materialize `df` and return it with its row count."""
    materialized_df, metric_values = materialize_with_metrics(df)
    return CountedDataFrame(materialized_df, metric_values["count"])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a new directory and delete it on exit.

    Intended for jobs that end in a write, especially the micro-batches of a long-running stream.
    """
    with files.own_folder(spark, _get_scratch_root(spark), "job") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)
