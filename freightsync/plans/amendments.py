"""What changed between the versions of a document.

Amended invoices and re-entered shipping documents are new rows with the same key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, TimestampNTZType, TimestampType

from freightsync.functions.clean import blank_to_null, trimmed_key, zero_date_to_null
from freightsync.operators.sequence import with_position
from freightsync.sources.stores import Sources

#: The columns that name a document, for each table with versions.
DOCUMENT_KEYS = {
    "ivcr1": ("RefNo",),
    "plvi1": ("RefNo",),
    "aeaw1": ("JobNo", "AwbNo"),
    "aiaw1": ("JobNo", "AwbNo"),
    "sebl1": ("JobNo", "BlNo"),
    "sibl1": ("JobNo", "BlNo"),
}


def shown(field: StructField) -> Column:
    """A value as text, the same for values that mean the same: blanks, zero dates and missing amounts."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return blank_to_null(value)
    if isinstance(field.dataType, DecimalType):
        return F.coalesce(value, F.lit(0)).cast("decimal(38,5)").cast("string")
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        # Not date_format, which would move local times that the session's time zone skips.
        text = zero_date_to_null(value.cast("timestamp_ntz")).cast("string")
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return value.cast("string")


def version_links(sources: Sources) -> DataFrame:
    """Each version with the one before it: source_table, TrxNo, previous_trxno.

    Versions are numbered in order across the cluster and meet their neighbour by
    number, so a document with very many versions is spread over tasks.
    """
    documents = []
    for table, keys in DOCUMENT_KEYS.items():
        names = [trimmed_key(blank_to_null(F.col(k))) for k in keys]
        rows = sources.table(table).where(reduce(and_, [n.isNotNull() for n in names]))
        documents.append(rows.select(F.lit(table).alias("source_table"), F.array(*names).alias("document"), "TrxNo"))
    order = [F.col("source_table"), F.col("document"), F.col("TrxNo")]
    numbered = with_position(reduce(DataFrame.unionByName, documents), order)
    before = numbered.select("source_table", "document", (F.col("pos") + 1).alias("pos"), F.col("TrxNo").alias("previous_trxno"))
    return numbered.join(before.hint("merge"), ["pos", "source_table", "document"]).select("source_table", "TrxNo", "previous_trxno")


def amendment_log(sources: Sources) -> DataFrame:
    """One row per version and column whose value differs from the version before."""
    links = version_links(sources)
    changes = []
    for table, keys in DOCUMENT_KEYS.items():
        rows = sources.table(table)
        fields = [f for f in rows.schema.fields if f.name not in ("TrxNo", *keys)]
        values = F.array(*[shown(f) for f in fields])
        # Whole rows as text take far more memory than their files suggest, so neither side is broadcast.
        new = rows.select("TrxNo", values.alias("new")).hint("merge")
        old = rows.select(F.col("TrxNo").alias("previous_trxno"), values.alias("old")).hint("merge")
        names = F.array(*[F.lit(f.name).alias("column_name") for f in fields]).alias("column_name")
        pairs = links.where(F.col("source_table") == table).join(new, "TrxNo").join(old, "previous_trxno")
        compared = pairs.select("source_table", "TrxNo", "previous_trxno", names, "new", "old")
        differing = F.filter(F.arrays_zip("column_name", "old", "new"), lambda c: ~c["old"].eqNullSafe(c["new"]))
        changes.append(compared.select("source_table", "TrxNo", "previous_trxno", F.explode(differing).alias("change")))
    return reduce(DataFrame.unionByName, changes).select(
        "source_table",
        "TrxNo",
        "previous_trxno",
        "change.column_name",
        F.col("change.old").alias("old_value"),
        F.col("change.new").alias("new_value"),
    )
