"""Helpers to create, union and repartition DataFrames and to run independent jobs concurrently."""

import contextvars
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, spark_partition_id, struct
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows whose size and emptiness the optimizer can infer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending each one's mapping key as `label_column`."""
    return union_all(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def evaluate_once(**columns: Column) -> Column:
    """Wrap columns in a single-row generator so that `select` evaluates them only once.

    The optimizer would otherwise inline expensive expressions into every filter that uses them.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def spread(df: DataFrame, unique_column: str, task_rows: int = 5000) -> DataFrame:
    """Repartition a Parquet scan with few row groups to parallelise expensive parsing.

    A task needs about `task_rows` rows to justify its overhead. Large inputs already use all cores
    and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * len(df.inputFiles()) > parallelism:
        return df
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    num_partitions = min(parallelism, sum(partition_sizes) // task_rows)
    return (
        df.repartition(num_partitions, unique_column)
        if num_partitions >= 2 * len(partition_sizes) > 0
        else df
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run Spark jobs concurrently so that small ones overlap, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` on each item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *[partial(job, item) for item in items]))
    )
