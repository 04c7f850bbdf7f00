"""Continuous delivery into the replica with Structured Streaming.

Detail lines and ledger rows arrive as files; each micro-batch is filtered,
cleaned and appended.  Spark's file sink with a checkpoint location records
every committed micro-batch, so a restart neither loses nor repeats rows.
Where a load's dedup must act on each micro-batch, `foreachBatch` appends the
batch to the replica as a partition of its own, which a replayed micro-batch
replaces.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightsync.functions.clean import trimmed_key
from freightsync.operators.relational import (
    descending,
    filter_after_mark,
    filter_key_nonblank,
    filter_not_null,
    keep_last_chain,
)
from freightsync.plans.loads import clean_columns
from freightsync.plans.specs import DetailSpec, HeaderSpec, source_columns
from freightsync.sources.stores import ReplicaStore


def source_schema(table: str) -> str:
    """DDL schema of a declared source table, for streaming reads."""
    return ", ".join(f"{name} {typ}" for name, typ in source_columns(table))


def table_glob(root: str, name: str) -> str:
    """A glob naming exactly `<root>/<name>.parquet`.

    As a glob the path streams both a table stored as one file and a table
    folder that receives new files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under `path` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def detail_lines_stream(stream: DataFrame, detail: DetailSpec, header_keys: DataFrame, key_column: str) -> DataFrame:
    """Streaming lines whose parent key is among `header_keys`, cleaned for the replica.

    A stream-static left semi join: the header key set is static, each line
    passes at most once, repeated lines stay repeated.
    """
    if detail.nonblank_key:
        stream = filter_key_nonblank(stream, detail.key)
    if detail.text_key:
        keys = header_keys.select(trimmed_key(F.col(key_column)).alias("_hk"))
        lkey = trimmed_key(stream[detail.key])
    else:
        keys = header_keys.select(F.col(key_column).alias("_hk"))
        lkey = stream[detail.key]
    keys = keys.where(F.col("_hk").isNotNull())
    return stream.join(keys, lkey == keys["_hk"], "left_semi").select(*clean_columns(detail.columns))


def header_rows_stream(stream: DataFrame, spec: HeaderSpec, mark: int | None = None) -> DataFrame:
    """Streaming header rows after the mark, cleaned; no dedup (append-only loads)."""
    return filter_not_null(filter_after_mark(stream, spec.cursor, mark), spec.not_null).select(*clean_columns(spec.columns))


def append_to_files(rows: DataFrame, sink_dir: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch to Parquet files under `sink_dir`, exactly once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_location).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)


def append_with_batch_dedup(
    stream: DataFrame,
    spec: HeaderSpec,
    store: ReplicaStore,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each micro-batch of `spec`'s source after the load's per-batch dedup.

    Each micro-batch is cleaned, reduced to the last row per dedup key (key
    after key) and appended as one batch named after the checkpoint folder and the
    epoch, so streams never take each other's batches for their own, and a
    replayed epoch replaces its own rows.
    """
    stream_id = hashlib.sha256(checkpoint_location.rstrip("/").encode()).hexdigest()[:16]

    def publish(batch: DataFrame, epoch_id: int) -> None:
        rows = filter_not_null(batch, spec.not_null).select(*clean_columns(spec.columns))
        if spec.dedup:
            rows = keep_last_chain(rows, spec.dedup, descending([], spec.cursor))
        store.append(spec.target, rows, f"s{stream_id}-e{epoch_id}")

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
