"""Data-quality and planning reports over the operational sources.

Each report is one or a few aggregations per table, combined with
`unionByName`; none collects rows to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.functions.clean import trimmed_key, zero_date
from freightsync.operators.relational import filter_after_mark, filter_not_null
from freightsync.plans import specs
from freightsync.plans.drains import header_drain
from freightsync.plans.loads import header_batch
from freightsync.sources.stores import Sources, schema_report


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Incremental sources, their extra filter and their first dedup key.
BACKLOG_SOURCES = (
    ("aeaw1", (), "JobNo"),
    ("sebl1", (), "JobNo"),
    ("sacb1", ("BookingNo",), "BookingNo"),
    ("ivcr1", (), "RefNo"),
)


def backlog_summary(sources: Sources, marks: Mapping[str, int | None] | None = None) -> DataFrame:
    """Rows after each source's mark, their TrxNo range and distinct first dedup keys."""
    marks = dict(marks or {})
    frames = []
    for table, not_null, key in BACKLOG_SOURCES:
        df = filter_not_null(filter_after_mark(sources.table(table), "TrxNo", marks.get(table)), not_null)
        frames.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_after_mark"),
                F.min("TrxNo").alias("first_trxno"),
                F.max("TrxNo").alias("last_trxno"),
                F.countDistinct(F.col(key)).alias("distinct_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.col("rows_after_mark").cast("bigint"),
                F.col("first_trxno").cast("bigint"),
                F.col("last_trxno").cast("bigint"),
                F.col("distinct_keys").cast("bigint"),
            )
        )
    return _union(frames)


# Header to enrichment joins: name, header table, header key column, join key, enrichment table.
ENRICHMENT_JOINS = (
    ("jpnl1", "jmjm1", "JobNo", "JobNo", "jpnl1"),
    ("aecs1", "aeaw1", "TrxNo", "AwbNo", "aecs1"),
    ("sebk1", "sebl1", "TrxNo", "BookingNo", "sebk1"),
)


def enrichment_fanout(sources: Sources) -> DataFrame:
    """Header rows matching two or more enrichment rows in their left join."""
    frames = []
    for name, header, header_key, key, side in ENRICHMENT_JOINS:
        counts = (
            sources.table(side)
            .groupBy(trimmed_key(F.col(key)).alias("_k"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .where(F.col("matches") >= 2)
        )
        h = sources.table(header).select(header_key, key) if header_key != key else sources.table(header).select(key)
        joined = h.join(counts, trimmed_key(h[key]) == counts["_k"])
        frames.append(
            joined.select(
                F.lit(name).alias("join_name"),
                F.col(header_key).cast("string").alias("header_key"),
                F.col(key).alias("key_value"),
                F.col("matches").cast("bigint"),
            )
        )
    return _union(frames)


# Detail table, its parent key, parent table, parent key, key is text.
DETAIL_PARENTS = (
    ("jmjm2", "JobNo", "jmjm1", "JobNo", True),
    ("aeaw2", "AwbNo", "aeaw1", "AwbNo", True),
    ("sebl2", "BlNo", "sebl1", "BlNo", True),
    ("ivcr2", "TrxNo", "ivcr1", "TrxNo", False),
)


def _blank_key(c, text: bool):
    return (c.isNull() | (F.rtrim(c) == F.lit(""))) if text else c.isNull()


def orphan_detail_lines(sources: Sources) -> DataFrame:
    """Per detail table: all lines, lines without a parent, and distinct orphan keys."""
    frames = []
    for detail, key, parent, parent_key, text in DETAIL_PARENTS:
        lines = sources.table(detail)
        norm = (lambda c: trimmed_key(c)) if text else (lambda c: c)
        parents = (
            sources.table(parent)
            .select(norm(F.col(parent_key)).alias("_pk"))
            .where(F.col("_pk").isNotNull())
            .distinct()
            .withColumn("_found", F.lit(True))
        )
        # Counted per parent first, so that a parent with very many lines joins as one row.
        counts = lines.groupBy(norm(F.col(key)).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        joined = counts.join(parents, F.col("_key") == parents["_pk"], "left")
        orphan = F.col("_found").isNull() | _blank_key(F.col("_key"), text)
        frames.append(
            joined.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("lines"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_lines"),
                F.count_if(orphan & ~_blank_key(F.col("_key"), text)).alias("orphan_keys"),
            ).select(
                F.lit(detail).alias("detail_table"),
                F.col("lines").cast("bigint"),
                F.col("orphan_lines").cast("bigint"),
                F.col("orphan_keys").cast("bigint"),
            )
        )
    return _union(frames)


def dropped_detail_lines(sources: Sources) -> DataFrame:
    """Lines whose header was read by the backlog load but removed by its dedup."""
    frames = []
    for spec in (specs.AIR_EXPORT_AWB, specs.SEA_EXPORT_BL, specs.CREDIT_INVOICE):
        d = spec.detail
        text = d.text_key
        norm = (lambda c: trimmed_key(c)) if text else (lambda c: c)
        read_keys = (
            sources.table(spec.source)
            .select(norm(F.col(d.key)).alias("_rk"))
            .where(F.col("_rk").isNotNull())
            .distinct()
        )
        loaded = header_batch(spec, sources, None, None)
        loaded_keys = loaded.select(norm(F.col(d.header_key)).alias("_lk")).where(F.col("_lk").isNotNull()).distinct()
        lines = sources.table(d.source).select(F.col(d.key).alias("_key"))
        if text:
            lines = lines.where(F.rtrim(F.col("_key")) != F.lit(""))
        lines = lines.where(F.col("_key").isNotNull())
        lines = lines.groupBy(norm(F.col("_key")).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        lines = lines.join(read_keys, F.col("_key") == read_keys["_rk"], "left_semi")
        lines = lines.join(loaded_keys, F.col("_key") == loaded_keys["_lk"], "left_anti")
        frames.append(
            lines.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("lines"),
                F.count(F.lit(1)).alias("parent_keys"),
            ).select(
                F.lit(d.target).alias("target"),
                F.col("lines").cast("bigint"),
                F.col("parent_keys").cast("bigint"),
            )
        )
    return _union(frames)


def soft_deleted_jobs(sources: Sources) -> DataFrame:
    """Jobs the job master load drops as soft-deleted: NULL status or 'DEL' before trailing spaces."""
    spec = specs.JOB_MASTER
    jobs = sources.table(spec.source)
    status = F.col(spec.status)
    return jobs.where(status.isNull() | (F.rtrim(status) == F.lit(spec.deleted_code))).select(spec.key, spec.status)


def source_schema_check(spark: SparkSession, sources: Sources) -> DataFrame:
    """One row per declared source column: expected type, found type and whether they agree."""
    rows = []
    for table in specs.SOURCE_TYPES:
        raw = sources.raw(table) if hasattr(sources, "raw") else sources.table(table)
        for name, expected, found, ok in schema_report(raw, table):
            rows.append((table, name, expected, found, ok))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    )


def source_blank_profile(sources: Sources) -> DataFrame:
    """NULLs, blank text and zero dates per string or date-time column of each source.

    One scan per table computes every column's counts; `stack` turns them into rows.
    """
    frames = []
    for table in specs.SOURCE_TYPES:
        df = sources.table(table)
        aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
        for i, (name, typ) in enumerate(specs.source_columns(table)):
            if typ not in ("string", "timestamp_ntz"):
                continue
            c = F.col(name)
            aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"n{i}"))
            if typ == "string":
                aggs.append(F.count(F.when(F.rtrim(c) == F.lit(""), F.lit(1))).alias(f"b{i}"))
                aggs.append(F.lit(0).cast("long").alias(f"z{i}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
                aggs.append(F.count(F.when(c == zero_date(), F.lit(1))).alias(f"z{i}"))
            entries.append((i, name))
        stacked = ", ".join(f"'{name}', n{i}, b{i}, z{i}" for i, name in entries)
        frames.append(
            df.agg(*aggs).selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(entries)}, {stacked}) AS (column_name, nulls, blanks, zero_dates)",
                "_rows AS rows",
            ).select(
                "table_name",
                "column_name",
                F.col("rows").cast("bigint"),
                F.col("nulls").cast("bigint"),
                F.col("blanks").cast("bigint"),
                F.col("zero_dates").cast("bigint"),
            )
        )
    return _union(frames)


# Business key columns whose cardinality sizes joins, dedup and shuffles.
KEY_COLUMNS = (
    ("jmjm1", "JobNo"),
    ("jpnl1", "JobNo"),
    ("jmjm2", "JobNo"),
    ("aeaw1", "JobNo"),
    ("aeaw1", "AwbNo"),
    ("aecs1", "AwbNo"),
    ("aeaw2", "AwbNo"),
    ("sebl1", "JobNo"),
    ("sebl1", "BlNo"),
    ("sebk1", "BookingNo"),
    ("sebl2", "BlNo"),
    ("sacb1", "BookingNo"),
    ("ivcr1", "RefNo"),
    ("ivcr2", "TrxNo"),
)


def source_key_cardinality_approx(sources: Sources, relative_error: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ distinct estimate per key column.

    One scan per table; the sketch merges partial states, so a hot key costs
    nothing extra.  The default 1% relative standard deviation keeps the
    estimate well within 5% of the exact count.
    """
    frames = []
    by_table: dict[str, list[str]] = {}
    for table, col in KEY_COLUMNS:
        by_table.setdefault(table, []).append(col)
    for table, columns in by_table.items():
        df = sources.table(table)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.approx_count_distinct(F.col(c), relative_error).alias(f"d{i}") for i, c in enumerate(columns)
        ]
        stacked = ", ".join(f"'{c}', d{i}" for i, c in enumerate(columns))
        frames.append(
            df.agg(*aggs).selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(columns)}, {stacked}) AS (key_column, approx_distinct)",
                "_rows AS rows",
            ).select(
                "table_name",
                "key_column",
                F.col("rows").cast("bigint"),
                F.col("approx_distinct").cast("double"),
            )
        )
    return _union(frames)


# Header loads of shipping documents, with the column that holds the document's number.
DOCUMENT_LOADS = (
    (specs.AIR_EXPORT_AWB, "AwbNo"),
    (specs.AIR_IMPORT_AWB, "AwbNo"),
    (specs.SEA_EXPORT_BL, "BlNo"),
    (specs.SEA_IMPORT_BL, "BlNo"),
)


def missing_documents(sources: Sources, batch_size: int | None = None) -> DataFrame:
    """Documents that a repeated load never brings to the replica, because dedup kept a later one of their job.

    One row per document number of a source table, with its rows there and the
    highest TrxNo.  `batch_size` is that of all four loads, by default each load's own.
    """
    frames = []
    for spec, column in DOCUMENT_LOADS:
        number = trimmed_key(F.col(column)).alias("document_no")
        entries = (
            sources.table(spec.source)
            .select(number, spec.cursor)
            .where(F.col("document_no") != F.lit(""))
            .groupBy("document_no")
            .agg(F.count(F.lit(1)).alias("entries"), F.max(spec.cursor).alias("last_trxno"))
        )
        loaded = header_drain(spec, sources, batch_size or spec.batch_size).select(number)
        missing = entries.join(loaded, "document_no", "left_anti")
        frames.append(missing.select(F.lit(spec.source).alias("source_table"), "document_no", "entries", "last_trxno"))
    return _union(frames)
