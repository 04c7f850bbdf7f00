"""A directory of the companies that documents name only in free text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightsync.plans.specs import source_columns
from freightsync.sources.stores import Sources

TABLES = ("jmjm2", "aeaw1", "aiaw1", "sebl1", "sebk1", "sibl1", "ivcr1", "plvx1")
ROLES = {
    "CustomerName": "customer",
    "BookingCustomerName": "customer",
    "ConsigneeName": "consignee",
    "ShipperName": "shipper",
    "DeliveryAgentName": "agent",
    "NotifyName": "notify",
    "VendorName": "vendor",
}


def party_key(name: Column) -> Column:
    """A name in lower case without anything but letters, marks and numbers of any script."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]", "")


def named_parties(rows: DataFrame, table: str) -> DataFrame:
    """A (role, name) row for every value of the table's columns that name a party."""
    columns = [name for name, _ in source_columns(table) if name in ROLES]
    values = [F.struct(F.lit(ROLES[c]).alias("role"), F.col(c).alias("name")) for c in columns]
    return rows.select(F.inline(F.array(*values))).where("name IS NOT NULL")


def party_directory(sources: Sources) -> DataFrame:
    """One row per party: its most frequent spelling, how many spellings, and how often it has each role.

    Every source row counts.  Names are counted by spelling first, so a party named in a
    third of all rows reaches the second grouping as a few rows.
    """
    roles = list(dict.fromkeys(ROLES.values()))
    named = reduce(DataFrame.unionByName, [named_parties(sources.table(table), table) for table in TABLES])
    spellings = named.groupBy("name").agg(
        F.count("*").alias("uses"), *[F.count_if(F.col("role") == role).alias(role) for role in roles]
    )
    usual = F.min(F.struct(-F.col("uses"), "name"))["name"]
    return (
        spellings.withColumn("party_key", party_key(F.col("name")))
        .where("party_key != ''")
        .groupBy("party_key")
        .agg(usual.alias("name"), F.count("*").alias("spellings"), *[F.sum(role).alias(role) for role in roles])
    )
