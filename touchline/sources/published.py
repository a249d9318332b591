"""Output directories for downstream tools, overwritten on each run.

The caller supplies the directory, so it is never deleted or cleared and a mistyped path does not
cause data loss. Results use numbered file names instead. Each run overwrites the files with those
names and replaces any stale result files with zero-row files.
"""

import posixpath
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from touchline.sources import files, wide_csv

_RESULT_PREFIX = "result-"


def overwrite_parquet(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the Parquet results in `output_dir` with `df`, preserving row order."""
    _publish(
        df.drop(*partition_by),
        output_dir,
        ".parquet",
        write=lambda staging_dir: files.write_parquet(df, staging_dir, partition_by),
        write_plain=files.write_parquet,
    )


def overwrite_csv(df: DataFrame, output_dir: str) -> None:
    """Overwrite the CSV results in `output_dir` with `df`, with a header in each file."""
    _publish(
        df, output_dir, ".csv", partial(wide_csv.write_csv, df), wide_csv.write_csv
    )


def _publish(
    schema_df: DataFrame,
    output_dir: str,
    suffix: str,
    write: Callable[[str], None],
    write_plain: Callable[[DataFrame, str], None],
) -> None:
    """Publish through a staging directory, so a failed job leaves the previous results intact."""
    spark = schema_df.sparkSession
    with files.own_folder(spark, output_dir, ".draft") as staging_dir:
        write(f"{staging_dir}/rows")
        existing = files.list_data_files(spark, output_dir)
        stale = {
            name
            for name in existing
            if posixpath.basename(name).startswith(_RESULT_PREFIX)
        }
        counts: Counter[str] = Counter()
        for name in files.list_data_files(spark, f"{staging_dir}/rows"):
            partition = posixpath.dirname(name)
            target = posixpath.join(
                partition, f"{_RESULT_PREFIX}{counts[partition]:08d}{suffix}"
            )
            counts[partition] += 1
            files.replace(spark, f"{staging_dir}/rows/{name}", f"{output_dir}/{target}")
            stale.discard(target)

        if stale:
            write_plain(schema_df.limit(0), f"{staging_dir}/blank")
            (name,) = files.list_data_files(spark, f"{staging_dir}/blank")
            empty_file_bytes = files.read_bytes(spark, f"{staging_dir}/blank/{name}")
            for target in stale:
                files.write_bytes(spark, f"{output_dir}/{target}", empty_file_bytes)
