"""Filters, joins, dedup, positions and run packing, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightsync.operators.relational import (
    descending,
    exclude_keys,
    filter_key_nonblank,
    filter_not_deleted,
    filter_not_null,
    keep_last,
    keep_last_chain,
    semi_join_keys,
)
from freightsync.operators.runs import _combined, _compact_table, _replay, _step, _table_frame, assign_runs
from freightsync.operators.sequence import prefix_bound, with_position
from freightsync.sources.stores import CatalogSources, SchemaMismatch, positional, scan_query


def test_soft_delete_filter(spark):
    df = spark.createDataFrame([(s,) for s in ["USE", "DEL", "DEL ", None, "", "del"]], "s string")
    kept = [r[0] for r in filter_not_deleted(df, "s", "DEL").collect()]
    assert sorted(kept) == ["", "USE", "del"]


def test_key_filters(spark):
    df = spark.createDataFrame([(s,) for s in ["B1", "", None, "  "]], "k string")
    assert sorted(r[0] for r in filter_not_null(df, ["k"]).collect()) == ["", "  ", "B1"]
    assert [r[0] for r in filter_key_nonblank(df, "k").collect()] == ["B1"]


def test_keep_last_groups_null_keys(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "B1"), (4, "B1"), (5, "b1")], "t long, k string")
    got = sorted(r[0] for r in keep_last(df, ["k"], descending([], "t")).collect())
    assert got == [2, 4, 5]


def test_chained_dedup_order_matters(spark):
    rows = [(1, "J1", "A"), (2, "J2", "B"), (3, "J2", "A"), (4, "J3", "C"), (5, "J4", "C"), (6, "J4", "D")]
    df = spark.createDataFrame(rows, "t long, job string, awb string").repartition(3)
    order = descending([], "t")
    assert sorted(r[0] for r in keep_last_chain(df, ["job", "awb"], order).collect()) == [3, 4, 6]
    assert sorted(r[0] for r in keep_last_chain(df, ["awb", "job"], order).collect()) == [3, 6]


def test_semi_join_ignores_trailing_spaces_and_nulls(spark):
    lines = spark.createDataFrame([("A",), ("A  ",), ("a",), (None,), ("B",), ("A",)], "k string")
    keys = spark.createDataFrame([("A ",), ("A",), (None,)], "k string")
    got = sorted(r[0] for r in semi_join_keys(lines, "k", keys, "k").collect())
    # Each line once even though its key appears twice among the headers.
    assert got == ["A", "A", "A  "]


def test_only_key_sets_of_a_known_small_size_are_broadcast(spark):
    lines, keys = (spark.range(5).select(F.col("id").cast("string").alias("k")) for _ in range(2))
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan(semi_join_keys(lines, "k", keys, "k", bound=10))
    assert "BroadcastHashJoin" not in plan(semi_join_keys(lines, "k", keys, "k"))
    assert "BroadcastHashJoin" not in plan(exclude_keys(lines, "k", keys, "k"))


def test_positional_append_matches_by_position(spark):
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    target = spark.createDataFrame([], "a string, b int").schema
    assert positional(df, target).columns == ["a", "b"]
    with pytest.raises(SchemaMismatch):
        positional(df.select("b"), target)
    with pytest.raises(SchemaMismatch):
        positional(df.select("a", "b"), target)


def test_positions_are_gap_free_across_partitions(spark):
    keys = list(range(0, 5000, 3))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, k % 4) for k in keys], "k long, w long").repartition(7)
    out = with_position(df, [F.col("k").asc()], name="pos", weight="w", running="cum").orderBy("k").collect()
    running = 0
    for i, r in enumerate(out, start=1):
        running += r["w"]
        assert r["pos"] == i
        assert r["cum"] == running


def test_equal_rows_are_spread_over_tasks_and_numbered_without_gaps(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 18_000, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_position(rows.repartition(8, "k"), [F.col("k").asc()], repeats=True)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r["pos"] for r in out.orderBy("pos").collect()] == list(range(1, 20_001))
    hot = [r["pos"] for r in out.where("k = 'hot'").orderBy("pos").collect()]
    assert hot == list(range(hot[0], hot[0] + 18_000))
    held = out.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1 and max(r["count"] for r in held) < 12_000


def brute_force_runs(weights, capacity):
    run, used, out = 0, 0, []
    for w in weights:
        if used == 0:
            run += 1
        take = min(w, capacity - used)
        used += take
        if used == capacity:
            used = 0
        out.append((run, take))
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=7), min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_combined_tables_act_like_their_chunks_in_a_row(weights, capacity):
    cuts = sorted({0, len(weights), *random.Random(len(weights)).sample(range(len(weights) + 1), 2)})
    chunks = [weights[a:b] for a, b in zip(cuts, cuts[1:])]
    tables = []
    for number, chunk in enumerate(chunks):
        low, total, *columns = _compact_table(np.array(chunk), capacity)
        tables.append(_table_frame(0, number, low, total, *columns))
    whole = _combined(pd.concat(tables), capacity, len(chunks))
    for used in range(capacity):
        exits, starts = _step(whole, np.array([used]))
        runs, take = _replay(np.array(weights), capacity, used, 0)
        assert starts[0] == runs[-1]
        assert exits[0] == (used + take.sum()) % capacity


def test_assign_runs_matches_brute_force_over_many_chunks(spark):
    rng = random.Random(11)
    weights = [rng.choice([1, 1, 1, 1, 2, 3, 12]) for _ in range(700)]
    trx = sorted(rng.sample(range(1, 100_000), len(weights)))
    df = spark.createDataFrame(list(zip(trx, weights)), "TrxNo long, w long").repartition(4)
    got = assign_runs(df, "TrxNo", "w", capacity=10, chunk_rows=37, fan=3).orderBy("TrxNo").collect()
    assert [(r["run"], r["take"]) for r in got] == brute_force_runs(weights, 10)


def test_prefix_with_a_null_key_excludes_everything(spark):
    df = spark.createDataFrame([(None,), ("J1",), ("J2",), ("J3",)], "k string")
    assert prefix_bound(df, "k", 2) == ("J1", True)
    clean = df.where("k IS NOT NULL")
    assert prefix_bound(clean, "k", 2) == ("J2", False)
    assert prefix_bound(clean, "k", 2, small=1) == ("J2", False)


def test_queries_over_sources_take_named_parameters(spark, tables):
    tables.table("ivcr1", [{"TrxNo": 5, "RefNo": "A"}, {"TrxNo": 9, "RefNo": "B' OR 1=1"}], 1).createOrReplaceTempView("ivcr1")
    query = "SELECT TrxNo FROM {ivcr1} WHERE TrxNo > :mark AND RefNo = :ref"
    got = scan_query(CatalogSources(spark), ["ivcr1"], query, {"mark": 6, "ref": "B' OR 1=1"})
    assert [r[0] for r in got.collect()] == [9]


def test_assign_runs_with_batches_larger_than_chunks(spark):
    rng = random.Random(4)
    weights = [rng.choice([1, 2, 5, 40]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(weights, start=1)), "TrxNo long, w long")
    got = assign_runs(df, "TrxNo", "w", capacity=97, chunk_rows=11).orderBy("TrxNo").collect()
    assert [(r["run"], r["take"]) for r in got] == brute_force_runs(weights, 97)
