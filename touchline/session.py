"""Spark session setup, tuned for the warehouse's jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and streams repeat several hundred distinct stages; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A fact row takes two to five bytes on disk but over a hundred in a sort or hash table. Partition
# sizes are measured in compressed bytes, so Spark's defaults would need gigabytes per task.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    # A row group is the smallest unit that a downstream task can read.
    "parquet.block.size": 8 << 20,
}

_PARTITION_SIZE_LOCK = threading.Lock()
# Per session: the number of active `small_tasks` contexts and the original settings to restore.
_partition_size_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Without `local_cores`, spark-submit sets the master."""
    conf = dict(SETTINGS)
    if local_cores is not None:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Local files are cheap to open, so even small ones are worth splitting across cores.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
        }
    conf |= settings or {}
    return SparkSession.builder.appName("touchline").config(map=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes at the limits in `PARTITION_SIZE_SETTINGS`.

    Settings that are already lower are left unchanged. Contexts may nest or overlap across
    threads; the last one to exit restores the original settings.
    """
    with _PARTITION_SIZE_LOCK:
        ref_count, saved_conf = _partition_size_overrides.get(spark) or (
            0,
            _reduce_partition_sizes(spark),
        )
        _partition_size_overrides[spark] = ref_count + 1, saved_conf
    try:
        yield
    finally:
        with _PARTITION_SIZE_LOCK:
            ref_count, saved_conf = _partition_size_overrides.pop(spark)
            if ref_count > 1:
                _partition_size_overrides[spark] = ref_count - 1, saved_conf
            else:
                for name, value in saved_conf.items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _reduce_partition_sizes(spark: SparkSession) -> dict[str, str | None]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    saved_conf = {}
    for name, limit in PARTITION_SIZE_SETTINGS.items():
        value = spark.conf.get(name, None)
        if value is None or parse_bytes(value) > limit:
            saved_conf[name] = value
            spark.conf.set(name, str(limit))
    return saved_conf
