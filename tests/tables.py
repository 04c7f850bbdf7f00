"""Small source tables built row by row inside tests.

Columns a test does not mention are NULL with the declared type, so each test
states only the values its case is about.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from freightsync.plans.specs import source_columns
from freightsync.sources.stores import FrameSources

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal(18,5)": DecimalType(18, 5),
    "timestamp_ntz": TimestampNTZType(),
}


def schema_of(table: str) -> StructType:
    return StructType([StructField(n, _TYPES[t], True) for n, t in source_columns(table)])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(text: str) -> Decimal:
    return Decimal(text)


class Tables:
    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str, rows: list[dict], partitions: int = 3) -> DataFrame:
        schema = schema_of(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return self.spark.createDataFrame(data, schema).repartition(partitions)

    def sources(self, **tables: list[dict]) -> FrameSources:
        frames = {name: self.table(name, rows) for name, rows in tables.items()}
        # Declared tables a test leaves out are present and empty.
        from freightsync.plans.specs import DECLARED_TYPES

        for name in DECLARED_TYPES:
            frames.setdefault(name, self.table(name, [], 1))
        return FrameSources(frames)
