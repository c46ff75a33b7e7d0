"""File utilities for any storage that Spark supports, built on the Hadoop FileSystem API."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes of the entries that Spark creates in an output directory.
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".spark-staging")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that have a ``_SUCCESS`` marker."""
    fs, pattern = _get_fs_and_path(spark, f"{escape_glob(folder)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )


def make_temporary_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a new directory that is deleted when the returned callback is called or the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_disjoint_paths(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise if any of ``targets`` overlaps ``source`` or another target, which would make overwriting it unsafe."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    paths = sorted(qualify_path(path) for path in (source, *targets))
    for outer, inner in zip(paths, paths[1:]):
        if inner.startswith(outer):
            raise ValueError(
                f"Input and output folders must not overlap, but {outer} holds {inner}."
            )


def create_overwrite_writer(
    rows: DataFrame, path: str, divided_by: str | None = None
) -> DataFrameWriter:
    """Create an overwrite-mode writer after checking that ``path`` contains only Spark output."""
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    allowed_prefixes = (
        (*_SPARK_OUTPUT_PREFIXES, f"{divided_by}=")
        if divided_by
        else _SPARK_OUTPUT_PREFIXES
    )
    for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        if not entry.getPath().getName().startswith(allowed_prefixes):
            raise ValueError(
                f"Refusing to overwrite {path}: {entry.getPath().getName()} is not a Spark output file."
            )
    writer = rows.write.mode("overwrite")
    return (
        writer.option("partitionOverwriteMode", "static").partitionBy(divided_by)
        if divided_by
        else writer
    )
