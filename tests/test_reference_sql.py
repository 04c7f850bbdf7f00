"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import os
from collections import Counter

import duckdb
import pytest

from freightsync import jobs
from freightsync.plans import specs
from freightsync.plans.loads import detail_batch, header_batch
from freightsync.plans.sql import reference_sql
from freightsync.sources.stores import ParquetSources

SQL = reference_sql()


def canon(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return None if v is None else str(v)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(canon(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(SQL[name], folder)
    assert df.columns == cols
    got = [tuple(canon(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(expected)


def test_detail_lines_are_ordered_by_trxno(spark, data_dir):
    got = [r["TrxNo"] for r in jobs.credit_invoice_detail_backlog(spark, f"{data_dir}/sf0.01").collect()]
    assert got == sorted(got)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_reaches_the_parquet_scan_and_no_python_udf(spark, data_dir):
    plan = plan_of(header_batch(specs.CREDIT_INVOICE, ParquetSources(spark, f"{data_dir}/sf0.01"), 5000))
    assert "GreaterThan(TrxNo,5000)" in plan.replace(" ", "")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_the_keys_of_a_batch_narrow_the_scan_of_its_lines(spark, data_dir):
    sources = ParquetSources(spark, f"{data_dir}/sf0.01")
    headers = header_batch(specs.CREDIT_INVOICE, sources, 5000)
    plan = plan_of(detail_batch(specs.CREDIT_INVOICE_DETAIL, headers, sources, 10, (5001, 5020))).replace(" ", "")
    assert "GreaterThanOrEqual(TrxNo,5001)" in plan and "LessThanOrEqual(TrxNo,5020)" in plan
    plan = plan_of(detail_batch(specs.JOB_COSTING, headers, sources, 10, ("AE1", "AE5"))).replace(" ", "")
    assert "GreaterThanOrEqual(JobNo,AE1)" in plan and "LessThan(JobNo,AE5!)" in plan


def test_approximate_key_cardinality_is_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r["table_name"], r["key_column"]): r for r in jobs.source_key_cardinality_approx(spark, folder).collect()}
    con = duckdb.connect()
    for (table, column), row in got.items():
        rows, exact = con.execute(
            f"SELECT count(*), count(DISTINCT {column}) FROM read_parquet('{folder}/{table}.parquet')"
        ).fetchone()
        assert row["rows"] == rows
        assert abs(row["approx_distinct"] - exact) <= 0.05 * exact


def test_invoice_stream_of_one_file_equals_the_backlog(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    streamed = [tuple(canon(v) for v in r) for r in jobs.credit_invoice_stream(spark, folder).collect()]
    backlog = [tuple(canon(v) for v in r) for r in jobs.credit_invoice_backlog(spark, folder).collect()]
    assert Counter(streamed) == Counter(backlog)


@pytest.mark.parametrize(
    "spec", [specs.CREDIT_INVOICE, specs.AIR_EXPORT_AWB, specs.SEA_EXPORT_BL, specs.CUSTOMS_PRIVILEGE], ids=lambda s: s.name
)
def test_backlog_plans_stay_distributed(spark, data_dir, spec):
    sources = ParquetSources(spark, f"{data_dir}/sf0.01")
    headers = header_batch(spec, sources, None, None)
    plans = [plan_of(headers)]
    if spec.detail is not None:
        plans.append(plan_of(detail_batch(spec.detail, headers, sources)))
    for plan in plans:
        assert "SinglePartition" not in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        # Dedup groups are trimmed in each task before the shuffle.
        assert "WindowGroupLimit" in plan
