"""The shipment register: one row per current shipment across all four shipping document sources.

Also each shipment's share of its job's profit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightsync.functions.clean import blank_to_null, trimmed_key
from freightsync.operators.relational import descending, filter_not_deleted, keep_last
from freightsync.operators.sequence import with_position
from freightsync.plans import specs
from freightsync.plans.loads import clean_columns, enriched_headers, tie_names
from freightsync.sources.stores import Sources

# Mode of transport, source table and the column that holds the document's number.
MODES = (
    ("air export", "aeaw1", "AwbNo"),
    ("air import", "aiaw1", "AwbNo"),
    ("sea export", "sebl1", "BlNo"),
    ("sea import", "sibl1", "BlNo"),
)
# Where a shipment's weight stands: on the lines of exports (table, column), on the document of imports.
LINE_WEIGHTS = {"air export": ("aeaw2", "GrossWeight"), "sea export": ("sebl2", "GrossWeight")}
DOCUMENT_WEIGHTS = {"air import": "ChargeWeight", "sea import": "MasterGrossWeight"}
PARTIES = ("CustomerName", "ConsigneeName", "ShipmentType", "ShipMode")


def _key(name: str) -> Column:
    """A key without trailing spaces; NULL when blank."""
    return trimmed_key(blank_to_null(F.col(name)))


def current_shipments(rows: DataFrame, mode: str, document: str, *further: Column) -> DataFrame:
    """The latest entry of each (job, document); rows that lack either are shipments of their own.

    `further` columns are taken from the same entry.
    """
    entries = rows.select(
        F.lit(mode).alias("mode"),
        "TrxNo",
        blank_to_null(F.col("JobNo")).alias("JobNo"),
        blank_to_null(F.col(document)).alias("document_no"),
        *[blank_to_null(F.col(c)).alias(c) for c in PARTIES],
        _key("JobNo").alias("_job"),
        _key(document).alias("_document"),
        *further,
    )
    # A row without a full key is alone in its group, so no group collects all such rows.
    alone = F.when(F.col("_job").isNull() | F.col("_document").isNull(), F.col("TrxNo"))
    latest = Window.partitionBy("_job", "_document", alone).orderBy(F.desc("TrxNo"))
    return entries.withColumn("_nth", F.row_number().over(latest)).where("_nth = 1").drop("_nth", "_document")


def latest_job_rows(sources: Sources) -> DataFrame:
    """JobDate and TotalProfitAmt of the last row that the job master load gives each live job."""
    spec = specs.JOB_MASTER
    jobs = filter_not_deleted(sources.table(spec.source), spec.status, spec.deleted_code)
    rows = enriched_headers(spec, sources, jobs, spec.enrichment.key, per_header=None)
    cleaned = rows.select(*clean_columns(spec.columns)).withColumn("_job", _key(spec.key))
    order = [F.col(spec.key).desc(), *descending(tie_names(spec.columns))]
    return keep_last(cleaned.where(F.col("_job").isNotNull()), ["_job"], order).select("_job", "JobDate", "TotalProfitAmt")


def shipment_register(sources: Sources) -> DataFrame:
    """Every current shipment with its parties, how many shipments share its job, and the job's date and profit."""
    shipments = reduce(
        DataFrame.unionByName, [current_shipments(sources.table(table), mode, number) for mode, table, number in MODES]
    )
    # Counted per job before the join, so a job with very many shipments needs no window.
    shared = shipments.where(F.col("_job").isNotNull()).groupBy("_job").agg(F.count(F.lit(1)).alias("job_shipments"))
    return (
        shipments.join(shared, "_job", "left")
        .join(latest_job_rows(sources), "_job", "left")
        .select("mode", "TrxNo", "JobNo", "document_no", *PARTIES, "job_shipments", "JobDate", "TotalProfitAmt")
    )


def _weight(c: Column) -> Column:
    """A weight; 0 when missing or negative."""
    return F.when(c > 0, c).otherwise(F.lit(0)).cast("decimal(18,5)")


def weighed_shipments(sources: Sources, mode: str, table: str, document: str) -> DataFrame:
    """The current shipments of one mode with their `weight`."""
    if mode in DOCUMENT_WEIGHTS:
        weight = _weight(F.col(DOCUMENT_WEIGHTS[mode])).cast("decimal(28,5)").alias("weight")
        return current_shipments(sources.table(table), mode, document, weight)
    lines, column = LINE_WEIGHTS[mode]
    weights = (
        sources.table(lines)
        .select(_key(document).alias("_document"), _weight(F.col(column)).alias("weight"))
        .where(F.col("_document").isNotNull())
        .groupBy("_document")
        .agg(F.sum("weight").alias("weight"))
    )
    shipments = current_shipments(sources.table(table), mode, document).withColumn("_document", _key("document_no"))
    return shipments.join(weights, "_document", "left").drop("_document").fillna(0, "weight")


def shipment_profit(sources: Sources) -> DataFrame:
    """Each job's profit split among its current shipments by weight, to the cent.

    Shares are cut toward zero; the cents left over go one each to the shares that lost most,
    ties to the first mode, then the lowest TrxNo.  Jobs without any weight are split evenly.
    Shares are ranked across the cluster, so a job may have any number of shipments.
    """
    shipments = reduce(DataFrame.unionByName, [weighed_shipments(sources, *mode) for mode in MODES])
    shipments = shipments.select("mode", "TrxNo", "JobNo", "document_no", "weight", "_job")
    totals = (
        shipments.where(F.col("_job").isNotNull())
        .groupBy("_job")
        .agg(F.sum("weight").alias("_total"), F.count("*").alias("_shipments"))
        .join(latest_job_rows(sources), "_job")
    )
    # Whole cents and hundred-thousandths of a unit of weight: nothing is rounded on the way.
    units = lambda c: (F.col(c) * 100_000).cast("decimal(25,0)")
    weightless = F.col("_total") == 0
    shares = (
        shipments.join(totals, "_job", "left")
        .withColumn("_cents", (F.abs("TotalProfitAmt") * 100).cast("decimal(13,0)"))
        .withColumn("_whole", F.when(weightless, F.col("_shipments")).otherwise(units("_total")))
        .withColumn("_part", F.col("_cents") * F.when(weightless, F.lit(1)).otherwise(units("weight")))
        .withColumn("_lost", F.col("_part") % F.col("_whole"))
    )
    ranked = with_position(shares, [F.col("_job"), F.desc("_lost"), F.col("mode"), F.col("TrxNo")])
    # What a job's shares lost adds up to whole cents.
    left_over = ranked.where(F.col("_cents").isNotNull()).groupBy("_job").agg(
        (F.min("pos") + F.expr("sum(_lost) div max(_whole)")).alias("_up_to")
    )
    cents = F.expr("_part div _whole") + (F.col("pos") < F.col("_up_to")).cast("bigint")
    return ranked.join(left_over, "_job", "left").select(
        "mode",
        "TrxNo",
        "JobNo",
        "document_no",
        "weight",
        (F.signum("TotalProfitAmt").cast("int") * cents.cast("decimal(13,0)") / 100).cast("decimal(13,2)").alias("profit"),
    )
