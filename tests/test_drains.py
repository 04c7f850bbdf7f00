"""Drains equal a loop of single batches from an empty target."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from freightsync.plans import specs
from freightsync.plans.drains import header_drain, job_master_drain, offset_drift
from freightsync.plans.loads import header_batch, job_master_batch
from freightsync.sources.stores import FrameSources


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def loop_header_batches(spec, src, n):
    """Brute force: run the single batch again and again, resuming from the highest TrxNo."""
    out, mark, run = [], None, 0
    while True:
        batch = header_batch(spec, src, mark, n).collect()
        if not batch:
            return out
        run += 1
        out.extend((run, *tuple(r)) for r in batch)
        mark = max(r["TrxNo"] for r in batch)


def loop_job_batches(spec, src, skip, n):
    out, mark, run = [], None, 0
    while True:
        batch = job_master_batch(spec, src, mark, skip=skip, batch_size=n).collect()
        if not batch:
            return out
        run += 1
        out.extend((run, *tuple(r)) for r in batch)
        mark = max(r["id"] for r in batch)


def random_air_export(rng, n=45):
    headers, flights = [], []
    for t in range(1, n + 1):
        job = rng.choice([f"J{t}", f"J{t - 1}", None])
        awb = rng.choice([f"A{t}", f"A{t - 2}", "", None, f"A{t} "])
        headers.append({"TrxNo": t * 3, "JobNo": job, "AwbNo": awb})
        for k in range(rng.choice([0, 1, 1, 2, 3, 14])):
            flights.append({"AwbNo": awb, "FlightNo": rng.choice(["F1", "F2", None, ""]), "AwbType": f"T{k % 2}"})
    return headers, flights


def test_air_export_drain_equals_batch_loop(tables):
    headers, flights = random_air_export(random.Random(5))
    src = tables.sources(aeaw1=headers, aecs1=flights)
    drained = header_drain(specs.AIR_EXPORT_AWB, src, 4)
    expected = loop_header_batches(specs.AIR_EXPORT_AWB, src, 4)
    cols = ["run"] + drained.columns[:-1]
    assert rows_of(drained, cols) == sorted(expected)


def test_credit_invoice_drain_equals_batch_loop(tables):
    rng = random.Random(3)
    rows = [{"TrxNo": t, "RefNo": rng.choice(["A", "B", "C", "A ", None])} for t in range(1, 40)]
    src = tables.sources(ivcr1=rows)
    drained = header_drain(specs.CREDIT_INVOICE, src, 3)
    expected = loop_header_batches(specs.CREDIT_INVOICE, src, 3)
    assert rows_of(drained, ["run"] + drained.columns[:-1]) == sorted(expected)


def test_job_master_drain_equals_batch_loop_and_ids_have_no_gaps(tables):
    rng = random.Random(9)
    jobs = [{"JobNo": f"J{i:03d}", "StatusCode": rng.choice(["USE", "DEL", "CLS", None, "DEL "])} for i in range(60)]
    # A soft-deleted tail makes the last runs reload the same jobs.
    jobs += [{"JobNo": f"K{i:03d}", "StatusCode": "DEL"} for i in range(9)] + [{"JobNo": "L000", "StatusCode": "USE"}]
    totals = [{"JobNo": j["JobNo"], "TotalCBM": None} for j in jobs for _ in range(rng.choice([0, 1, 1, 2, 5]))]
    src = tables.sources(jmjm1=jobs, jpnl1=totals)
    drained = job_master_drain(specs.JOB_MASTER, src, skip=3, batch_size=4)
    expected = loop_job_batches(specs.JOB_MASTER, src, 3, 4)
    cols = ["run"] + drained.columns[:-1]
    assert rows_of(drained, cols) == sorted(expected)
    ids = sorted(r["id"] for r in drained.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_offset_drift_on_deleted_job(tables, spark):
    jobs = [{"JobNo": f"J{i}", "StatusCode": "DEL" if i == 2 else "USE"} for i in range(1, 6)]
    src = tables.sources(jmjm1=jobs)
    drained = job_master_drain(specs.JOB_MASTER, src, skip=0, batch_size=2)
    assert [(r["run"], r["JobNo"], r["id"]) for r in drained.orderBy("id").collect()] == [
        (1, "J1", 1), (1, "J3", 2), (2, "J3", 3), (2, "J4", 4), (3, "J5", 5)
    ]
    drift = offset_drift(specs.JOB_MASTER, src, skip=0, batch_size=2)
    assert rows_of(drift, ["JobNo", "offset_loads", "key_loads"]) == [("J3", 2, 1)]


def test_drain_without_batch_limit_is_one_backlog_run(tables):
    src = tables.sources(ivcr1=[{"TrxNo": t, "RefNo": "A" if t % 2 else "B"} for t in range(10)])
    drained = header_drain(specs.CREDIT_INVOICE, src, None)
    assert rows_of(drained, ["run", "TrxNo"]) == [(1, 8), (1, 9)]
    assert drained.where(F.col("run") != 1).count() == 0


def test_drain_does_not_depend_on_partitioning(tables, spark):
    headers, flights = random_air_export(random.Random(21), n=60)
    narrow = tables.sources(aeaw1=headers, aecs1=flights)
    wide = FrameSources({k: v.repartition(7) for k, v in narrow.frames.items()})
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = rows_of(header_drain(specs.AIR_EXPORT_AWB, narrow, 5), ["run", "TrxNo", "FlightNo", "AwbType"])
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = rows_of(header_drain(specs.AIR_EXPORT_AWB, wide, 5), ["run", "TrxNo", "FlightNo", "AwbType"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert first == second
    # The mark never falls: each run's cursor values lie above the previous run's.
    by_run = {}
    for run, trx, _, _ in first:
        by_run.setdefault(run, []).append(trx)
    runs = sorted(by_run)
    assert all(min(by_run[b]) > max(by_run[a]) for a, b in zip(runs, runs[1:]))
