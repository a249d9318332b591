"""File operations on any Hadoop-compatible file system, using the session's credentials."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write Parquet to a new directory with no `_SUCCESS` marker; callers track completion."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).parquet(folder, partitionBy=list(partition_by))


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sorted order that matches a glob pattern, or None."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the non-hidden files under `folder` as sorted relative paths."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    paths = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        if status.isDirectory():
            paths += [
                f"{name}/{child}"
                for child in list_data_files(spark, f"{folder}/{name}")
            ]
        else:
            paths.append(name)
    return sorted(paths)


@contextmanager
def own_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under `parent` and delete it on exit."""
    temp_dir = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within a file system, overwriting `target`. Copy it if the rename fails."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(hadoop.Path(source), target_path):
        hadoop.FileUtil.copy(
            fs, hadoop.Path(source), fs, target_path, False, fs.getConf()
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises FileExistsError if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
