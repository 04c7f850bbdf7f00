"""Where rows come from and where they go.

Sources are read with their declared types and rejected on a mismatch.  Targets
are catalog tables that take each batch by column position as a partition of its
own.  A load writes its lines first and its header last, and the next load starts from
the header's highest key.  A run that stops before its header is written thus
leaves the mark as it was; the retry computes the same batch again and replaces
the lines that were left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightsync.plans.specs import DECLARED_TYPES, source_columns
from freightsync.scratch import exists, result_database


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or carries it with another type."""


def schema_report(df: DataFrame, table: str) -> list[tuple[str, str, str | None, bool]]:
    """(column, expected type, found type or None, ok) for each declared column of `table`.

    Column names match case-insensitively; extra source columns are ignored.
    """
    found = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for name, expected in source_columns(table):
        got = found.get(name.lower())
        out.append((name, expected, got, got == expected))
    return out


def checked(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of a source, spelled as declared; raises on any mismatch."""
    report = schema_report(df, table)
    bad = [r for r in report if not r[3]]
    if bad:
        raise SchemaMismatch(f"{table}: " + ", ".join(f"{c} expected {e}, found {g}" for c, e, g, _ in bad))
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(by_lower[c.lower()]).alias(c) for c, _, _, _ in report])


class Sources:
    """A named set of source tables."""

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError


class ParquetSources(Sources):
    """Source tables stored as `<root>/<name>.parquet`, checked on read."""

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.check = check

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        df = self.raw(name)
        if self.check and name in DECLARED_TYPES:
            df = checked(df, name)
        return df


class FrameSources(Sources):
    """Source tables given as DataFrames; tables it does not hold come from `fallback`."""

    def __init__(self, frames: Mapping[str, DataFrame], fallback: Sources | None = None, check: bool = True):
        self.frames = dict(frames)
        self.fallback = fallback
        self.check = check

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            df = self.frames[name]
            return checked(df, name) if self.check and name in DECLARED_TYPES else df
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback.table(name)


class CatalogSources(Sources):
    """Source tables registered in the session catalog, as `<database>.<name>`, checked on read."""

    def __init__(self, spark: SparkSession, database: str | None = None, check: bool = True):
        self.spark = spark
        self.database = database
        self.check = check

    def raw(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}" if self.database else name)

    def table(self, name: str) -> DataFrame:
        df = self.raw(name)
        return checked(df, name) if self.check and name in DECLARED_TYPES else df


class JdbcSources(Sources):
    """Source tables read over JDBC, split into parallel range reads on an integer column.

    `partitioning` maps a table to (column, lower bound, upper bound, number of
    partitions), for example the TrxNo range of a header table; other tables
    are read in one partition.  Filters such as the mark reach the database as
    a WHERE clause.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
        check: bool = True,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.partitioning = dict(partitioning or {})
        self.check = check

    def raw(self, name: str) -> DataFrame:
        if name in self.partitioning:
            column, lower, upper, parts = self.partitioning[name]
            return self.spark.read.jdbc(
                self.url, name, column=column, lowerBound=lower, upperBound=upper,
                numPartitions=parts, properties=self.properties,
            )
        return self.spark.read.jdbc(self.url, name, properties=self.properties)

    def table(self, name: str) -> DataFrame:
        df = self.raw(name)
        return checked(df, name) if self.check and name in DECLARED_TYPES else df


def scan_query(sources: Sources, names: Sequence[str], query: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """The result of a SELECT over the named sources, with its named parameters bound to `args`.

    The query names a table as `{ivcr1}` and a parameter as `:mark`; values are
    bound, never pasted into the text.
    """
    tables = {name: sources.table(name) for name in names}
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(query, args=dict(args or {}), **tables)


def positional(df: DataFrame, schema: StructType) -> DataFrame:
    """Match `df` to `schema` by column position, as an INSERT without a column list.

    A different width is an error; each column must already carry the target
    type (no silent narrowing).
    """
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(f"batch has {len(df.columns)} columns, target has {len(schema.fields)}")
    renamed = df.toDF(*schema.names)
    for f, g in zip(renamed.schema.fields, schema.fields):
        if f.dataType != g.dataType:
            raise SchemaMismatch(f"column {g.name}: batch type {f.dataType.simpleString()}, target {g.dataType.simpleString()}")
    return renamed


class ReplicaStore:
    """The replica: its targets are tables of one catalog database, partitioned by `batch`.

    Every batch is one partition.  Appending a batch replaces its own partition and
    no other, so a repeated append leaves its rows once.  The tables lie below
    `root`; a session without a shared catalog registers those it finds there.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "replica_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    @staticmethod
    def temporary(spark: SparkSession) -> ReplicaStore:
        """An empty replica that is dropped when the process ends."""
        name, root = result_database(spark)
        return ReplicaStore(spark, root, name)

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _create(self, table: str, schema: StructType) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns}, batch string) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (batch) LOCATION '{self.root}/{table}'"
        )

    def _known(self, table: str) -> bool:
        if self.spark.catalog.tableExists(self._name(table)):
            return True
        if not exists(self.spark, f"{self.root}/{table}"):
            return False
        self._create(table, self.spark.read.parquet(f"{self.root}/{table}").drop("batch").schema)
        self.spark.sql(f"ALTER TABLE {self._name(table)} RECOVER PARTITIONS")
        return True

    def batches(self, table: str) -> list[str]:
        """The names of a target's batches; the catalog lists them without reading data."""
        if not self._known(table):
            return []
        return [unquote(r[0].removeprefix("batch=")) for r in self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()]

    def read(self, table: str, batch: str | None = None) -> DataFrame | None:
        """The rows of a target, or of one of its batches; None when nothing was ever appended."""
        if not self._known(table):
            return None
        rows = self.spark.table(self._name(table))
        return (rows if batch is None else rows.where(F.col("batch") == F.lit(batch))).drop("batch")

    def append(self, table: str, df: DataFrame, batch: str, mark: str | None = None) -> tuple[int, object]:
        """Append a batch by column position; return its rows and the highest value of its column `mark`.

        Both are taken while the rows are written.  An empty batch writes nothing.
        """
        if self._known(table):
            df = positional(df, self.read(table).schema)
        else:
            self._create(table, df.schema)
        seen = Observation()
        highest = F.max(mark) if mark else F.max(F.lit(None).cast("long"))
        rows = df.observe(seen, F.count(F.lit(1)).alias("rows"), highest.alias("mark"))
        rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").insertInto(self._name(table))
        return seen.get["rows"], seen.get["mark"]

    def clear(self, table: str, batch: str) -> None:
        """Empty a batch that an unfinished load left behind."""
        if batch in self.batches(table):
            self.spark.sql(
                f"INSERT OVERWRITE {self._name(table)} PARTITION (batch = '{batch}') SELECT * FROM {{none}}",
                none=self.spark.createDataFrame([], self.read(table).schema),
            )

    @cached_property
    def _footers(self) -> SparkSession:
        """A session that answers MAX from the statistics in Parquet footers."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session

    def highest(self, table: str, column: str) -> DataFrame | None:
        """MAX(column) over a target as a plan that reads file footers, not the column."""
        if not self.batches(table):
            return None
        return self._footers.read.parquet(f"{self.root}/{table}").agg(F.max(column))

    def mark(self, table: str, column: str):
        """High-water mark of a target; None when it is empty."""
        highest = self.highest(table, column)
        return None if highest is None else highest.first()[0]
