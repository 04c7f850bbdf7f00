"""Intermediate tables that several later jobs read.

They are Parquet tables in the session's shared checkpoint folder, so a lost
executor loses no work, a later job reads only the columns it needs, and
nothing is computed twice.  A `Scratch` deletes the tables of one operator as
soon as its result is stored; stored results live until the process ends.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from freightsync.session import checkpoint_dir

_results: list[tuple[SparkSession, str]] = []
_databases: list[tuple[SparkSession, str]] = []


def _folder(spark: SparkSession, path: str) -> tuple:
    """A path with its file system, which may be local or remote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    folder, files = _folder(spark, path)
    return files.exists(folder)


def _delete(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:  # else the session has ended
        folder, files = _folder(spark, path)
        files.delete(folder, True)


@atexit.register
def _clear() -> None:
    while _databases:
        spark, name = _databases.pop()
        if spark.sparkContext._jsc is not None:
            spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    while _results:
        _delete(*_results.pop())


def new_folder(spark: SparkSession) -> str:
    """A folder name that nothing uses yet, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_folder(spark: SparkSession) -> str:
    """A new folder for a result, deleted when the process ends."""
    path = new_folder(spark)
    _results.append((spark, path))
    return path


def result_database(spark: SparkSession) -> tuple[str, str]:
    """A name and a new folder for a catalog database, both dropped when the process ends."""
    path = result_folder(spark)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    _databases.append((spark, name))
    return name, path


def saved(df: DataFrame) -> DataFrame:
    """Write df once and return the stored table, which lasts until the process ends."""
    return _write(df, result_folder(df.sparkSession))


class Scratch:
    """Tables that are deleted when the `with` block ends."""

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        while self._made:
            _delete(*self._made.pop())

    def save(self, df: DataFrame) -> DataFrame:
        path = new_folder(df.sparkSession)
        self._made.append((df.sparkSession, path))
        return _write(df, path)
