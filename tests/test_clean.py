"""Cleaning rules: blank text, zero dates, fills and the numeric(13,2) cast."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightsync.functions.clean import (
    blank_to_null,
    null_to_blank,
    null_to_zero_date,
    to_measure,
    zero_date_to_null,
)
from tests.tables import ts


def column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_blank_text_becomes_null_other_text_untrimmed(spark):
    df = column(spark, [None, "", "  ", " a ", "a ", "\t"], "string")
    got = [r[0] for r in df.select(blank_to_null(F.col("v"))).collect()]
    # Only U+0020 counts as a space: a no-break space or a tab keeps the value.
    assert got == [None, None, None, " a ", "a ", "\t"]


def test_null_to_blank(spark):
    df = column(spark, [None, "", "x"], "string")
    assert [r[0] for r in df.select(null_to_blank(F.col("v"))).collect()] == ["", "", "x"]


def test_zero_date_rules(spark):
    zero = ts("1900-01-01 00:00:00")
    later = ts("1900-01-01 00:00:01")
    df = column(spark, [None, zero, later], "timestamp_ntz")
    assert [r[0] for r in df.select(zero_date_to_null(F.col("v"))).collect()] == [None, None, later]
    assert [r[0] for r in df.select(null_to_zero_date(F.col("v"))).collect()] == [zero, zero, later]


def test_zero_date_ignores_session_time_zone(spark):
    zero = ts("1900-01-01 00:00:00")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
        df = column(spark, [zero], "timestamp_ntz")
        assert df.select(zero_date_to_null(F.col("v"))).first()[0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_measure_rounds_half_away_from_zero(spark):
    df = column(spark, [None, Decimal("2.675"), Decimal("-0.125"), Decimal("12.34500"), Decimal("0.00499")], "decimal(18,5)")
    got = [r[0] for r in df.select(to_measure(F.col("v"))).collect()]
    assert got == [Decimal("0.00"), Decimal("2.68"), Decimal("-0.13"), Decimal("12.35"), Decimal("0.00")]
    assert df.select(to_measure(F.col("v"))).schema.fields[0].dataType.simpleString() == "decimal(13,2)"


def test_measure_overflow_fails_instead_of_truncating(spark):
    df = column(spark, [Decimal("100000000000")], "decimal(18,5)")
    with pytest.raises(Exception, match="(?i)does not fit numeric"):
        df.select(to_measure(F.col("v"))).collect()


def test_measure_overflow_fails_without_ansi_mode(spark):
    df = column(spark, [Decimal("-99999999999.995"), Decimal("99999999999.99")], "decimal(18,5)")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert df.limit(1).select(to_measure(F.col("v"))).count() == 1
        with pytest.raises(Exception, match="numeric"):
            df.select(to_measure(F.col("v"))).collect()
        ok = column(spark, [Decimal("99999999999.99")], "decimal(18,5)")
        assert ok.select(to_measure(F.col("v"))).first()[0] == Decimal("99999999999.99")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
