"""Whether goods were cleared by customs before they left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightsync.functions.clean import blank_to_null, trimmed_key, zero_date_to_null
from freightsync.sources.stores import Sources


def _key(name: str) -> Column:
    """A key without trailing spaces; NULL when blank."""
    return trimmed_key(blank_to_null(F.col(name)))


def _date(name: str) -> Column:
    return zero_date_to_null(F.col(name).cast("timestamp_ntz"))


def _latest_bookings(rows: DataFrame, mode: str, *details: Column) -> DataFrame:
    """The row with the highest TrxNo of each booking."""
    keyed = rows.select(_key("BookingNo").alias("booking_no"), F.struct("TrxNo", *details).alias("last"))
    latest = keyed.where(F.col("booking_no").isNotNull()).groupBy("booking_no").agg(F.max("last").alias("last"))
    return latest.select(F.lit(mode).alias("mode"), "booking_no", "last.*")


def export_customs_check(sources: Sources) -> DataFrame:
    """Each export booking with its departure, its approvals and whether the first one came in time.

    status is 'missing' without an approval, 'undated' if either date is unknown, 'late' if
    the first approval falls on a day after the departure, else 'in time'.
    """
    flights = (
        sources.table("aecs1")
        .select(_key("AwbNo").alias("awb_no"), _date("CSFlightDate").alias("flight"))
        .where(F.col("awb_no").isNotNull())
        .groupBy("awb_no")
        .agg(F.min("flight").alias("departs"))
    )
    air = _latest_bookings(sources.table("aeaw1"), "air", _key("AwbNo").alias("awb_no"))
    sea = _latest_bookings(sources.table("sebl1"), "sea", _date("EtdDate").alias("departs"))
    approvals = (
        sources.table("sacb1")
        .select(
            _key("BookingNo").alias("booking_no"),
            _date("ApproveDateTime").alias("approved"),
            F.struct("TrxNo", blank_to_null(F.col("CustomsPrivilege")).alias("privilege")).alias("last"),
        )
        .where(F.col("booking_no").isNotNull())
        .groupBy("booking_no")
        .agg(F.count("*").alias("approvals"), F.min("approved").alias("first_approved"), F.max("last").alias("last"))
    )
    status = (
        F.when(F.col("approvals").isNull(), "missing")
        .when(F.col("departs").isNull() | F.col("first_approved").isNull(), "undated")
        .when(F.to_date("first_approved") > F.to_date("departs"), "late")
        .otherwise("in time")
    )
    return (
        air.join(flights, "awb_no", "left")
        .drop("awb_no")
        .unionByName(sea)
        .join(approvals, "booking_no", "left")
        .select(
            "mode",
            "booking_no",
            "TrxNo",
            "departs",
            F.coalesce("approvals", F.lit(0)).cast("bigint").alias("approvals"),
            "first_approved",
            F.col("last.privilege").alias("customs_privilege"),
            status.alias("status"),
        )
    )
