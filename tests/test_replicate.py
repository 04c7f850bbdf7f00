"""Replication passes: first load, resume, nothing new, restart after a stop."""

from __future__ import annotations

import pytest

from freightsync.plans import specs
from freightsync.plans.drains import detail_drain, header_drain
from freightsync.plans.replicate import GroupLoad, publish_drain, replicate, target_counts
from freightsync.scratch import Scratch
from freightsync.sources.stores import ReplicaStore, SchemaMismatch

LOADS = (specs.JOB_MASTER, specs.CREDIT_INVOICE)


def invoice_sources(tables):
    return tables.sources(
        jmjm1=[{"JobNo": f"J{i:02d}", "StatusCode": "USE"} for i in range(25)],
        jmjm2=[{"JobNo": f"J{i:02d}", "LineItemNo": k} for i in range(25) for k in range(2)],
        ivcr1=[{"TrxNo": t, "RefNo": f"R{t % 7}"} for t in range(0, 30)],
        ivcr2=[{"TrxNo": t, "LineItemNo": 1} for t in range(0, 30)],
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def audit(df):
    return {r["target"]: (r["new_rows"], r["next_mark"]) for r in df.collect()}


def test_passes_resume_from_the_marks(tables, spark, tmp_path):
    src = invoice_sources(tables)
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    first = audit(replicate(spark, src, store, LOADS))
    assert first["JobMaster_SealCostAmt_Table"] == (8, 8)  # 25 jobs - 17 skipped
    assert first["JobCosting_Table"] == (16, None)
    assert first["CreditInvoice_Table"][1] == 9
    second = audit(replicate(spark, src, store, LOADS))
    assert second["CreditInvoice_Table"][1] == 19
    # The offset cursor counts source rows: the second pass skips 8 + 17 jobs.
    assert second["JobMaster_SealCostAmt_Table"] == (0, 8)
    assert store.read("CreditInvoice_Table").count() == first["CreditInvoice_Table"][0] + second["CreditInvoice_Table"][0]


def test_rerun_with_nothing_new_changes_nothing(tables, spark, tmp_path):
    src = invoice_sources(tables)
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    replicate(spark, src, store, (specs.CREDIT_INVOICE,), batch_size=None)
    before = store.read("CreditInvoice_Table").count()
    again = audit(replicate(spark, src, store, (specs.CREDIT_INVOICE,)))
    assert again["CreditInvoice_Table"] == (0, 29)
    assert again["CreditInvoice_Detail_Table"] == (0, None)
    assert store.read("CreditInvoice_Table").count() == before


def test_restart_after_stop_leaves_every_row_once(tables, spark, tmp_path):
    src = invoice_sources(tables)
    clean = ReplicaStore(spark, str(tmp_path / "clean"))
    whole = audit(replicate(spark, src, clean, LOADS))
    expected = {r["target"]: r["rows"] for r in target_counts(spark, clean, LOADS).collect()}

    store = ReplicaStore(spark, str(tmp_path / "stopped"))
    GroupLoad(specs.JOB_MASTER, src, store, pass_id="night").run()
    with Scratch() as scratch:
        GroupLoad(specs.CREDIT_INVOICE, src, store, pass_id="night").append_lines(scratch)
    # The pass stops here: lines are written, their header is not, and the mark has not moved.
    assert store.mark("CreditInvoice_Table", "TrxNo") is None
    for _ in range(2):
        assert audit(replicate(spark, src, store, LOADS, pass_id="night")) == whole
        assert {r["target"]: r["rows"] for r in target_counts(spark, store, LOADS).collect()} == expected
    assert rows(store.read("CreditInvoice_Detail_Table")) == rows(clean.read("CreditInvoice_Detail_Table"))


def test_lines_left_by_a_stopped_load_go_even_if_the_retry_has_none(tables, spark, tmp_path):
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    with Scratch() as scratch:
        GroupLoad(specs.CREDIT_INVOICE, invoice_sources(tables), store).append_lines(scratch)
    assert store.read("CreditInvoice_Detail_Table").count() > 0
    GroupLoad(specs.CREDIT_INVOICE, tables.sources(ivcr1=[{"TrxNo": 5, "RefNo": "A"}]), store).run()
    assert store.read("CreditInvoice_Detail_Table").count() == 0
    assert store.read("CreditInvoice_Table").count() == 1


def test_batches_go_to_a_target_by_position(spark, tmp_path):
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    assert store.append("T", spark.createDataFrame([(1, "x")], "id long, name string"), "m0", "id") == (1, 1)
    other = spark.createDataFrame([(2, "y")], "other long, label string")
    for _ in range(2):  # a repeated batch replaces itself
        assert store.append("T", other, "m1", None) == (1, None)
    assert rows(store.read("T")) == [(1, "x"), (2, "y")]
    assert store.read("T").columns == ["id", "name"]
    with pytest.raises(SchemaMismatch):
        store.append("T", spark.createDataFrame([("3", "z")], "id string, name string"), "m2")


def test_the_mark_is_read_from_file_footers(spark, tmp_path):
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    assert store.mark("T", "TrxNo") is None
    table = spark.createDataFrame([(3, "x"), (8, "y")], "TrxNo long, name string")
    assert store.append("T", table.limit(0), "m0", "TrxNo") == (0, None)
    assert store.mark("T", "TrxNo") is None
    store.append("T", table, "m0")
    store.append("T", table.where("TrxNo < 5"), "m8")
    assert store.mark("T", "TrxNo") == 8
    plan = store.highest("T", "TrxNo")._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(TrxNo)]" in plan


def test_a_new_catalog_finds_the_tables_of_a_folder(spark, tmp_path):
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    store.append("T", spark.createDataFrame([(3, "x")], "TrxNo long, name string"), "m0")
    again = ReplicaStore(spark, str(tmp_path / "replica"), database="found_again")
    assert again.mark("T", "TrxNo") == 3 and again.batches("T") == ["m0"]
    assert spark.table("found_again.T").count() == 1


def test_published_drain_is_the_replica_and_later_passes_resume_after_it(tables, spark, tmp_path):
    src = invoice_sources(tables)
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    drained = header_drain(specs.CREDIT_INVOICE, src, 4)
    lines = detail_drain(specs.CREDIT_INVOICE, drained, src)
    counts = publish_drain(store, specs.CREDIT_INVOICE, drained, lines)
    assert counts == {"CreditInvoice_Table": drained.count(), "CreditInvoice_Detail_Table": lines.count()}
    assert rows(store.read("CreditInvoice_Table")) == rows(drained.drop("run"))
    assert store.mark("CreditInvoice_Table", "TrxNo") == 29
    again = audit(replicate(spark, src, store, (specs.CREDIT_INVOICE,)))
    assert again["CreditInvoice_Table"] == (0, 29)
