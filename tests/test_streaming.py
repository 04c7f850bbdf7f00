"""Streaming delivery: a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightsync.plans import specs
from freightsync.sources.stores import ReplicaStore
from freightsync.streaming import delivery
from tests.tables import Tables


def write_part(tables: Tables, folder, name, rows):
    tables.table("ivcr2" if name == "lines" else "ivcr1", rows, 1).write.mode("append").parquet(str(folder))


def test_detail_stream_restarts_without_loss_or_repeats(tables, spark, tmp_path):
    landing = tmp_path / "landing"
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    headers = spark.createDataFrame([(1,), (2,)], "TrxNo long")
    write_part(tables, landing, "lines", [{"TrxNo": 1, "LineItemNo": 1}, {"TrxNo": 3, "LineItemNo": 1}])

    def run():
        stream = delivery.read_stream(spark, str(landing), delivery.source_schema("ivcr2"))
        rows = delivery.detail_lines_stream(stream, specs.CREDIT_INVOICE_DETAIL, headers, "TrxNo")
        delivery.append_to_files(rows, sink, ckpt).awaitTermination()

    run()
    write_part(tables, landing, "lines", [{"TrxNo": 2, "LineItemNo": 1}, {"TrxNo": 2, "LineItemNo": 1}])
    run()
    run()
    got = sorted((r["TrxNo"], r["LineItemNo"]) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 1), (2, 1), (2, 1)]


def test_ledger_stream_takes_rows_after_mark_in_any_order(tables, spark, tmp_path):
    landing = tmp_path / "landing"
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    write_part(tables, landing, "headers", [{"TrxNo": 7, "RefNo": "A"}, {"TrxNo": 2, "RefNo": "B"}])
    write_part(tables, landing, "headers", [{"TrxNo": 5, "RefNo": "A", "InvoiceAndVatLocalAmt": None}])
    stream = delivery.read_stream(spark, str(landing), delivery.source_schema("ivcr1"), max_files_per_trigger=1)
    ledger = stream.select(
        "TrxNo", "RefNo", "CustomerName", F.col("InvoiceNo").alias("InvoiceOrChequeNo"), "ApplyToInvoice",
        F.col("InvoiceAndVatLocalAmt").alias("LocalAmt"),
    )
    rows = delivery.header_rows_stream(ledger, specs.SALES_LEDGER, mark=3)
    delivery.append_to_files(rows, sink, ckpt).awaitTermination()
    got = sorted((r["TrxNo"], str(r["LocalAmt"])) for r in spark.read.parquet(sink).collect())
    assert got == [(5, "0.00"), (7, "0.00")]


def test_per_micro_batch_dedup_is_idempotent(tables, spark, tmp_path):
    landing = tmp_path / "landing"
    store = ReplicaStore(spark, str(tmp_path / "replica"))
    ckpt = str(tmp_path / "ckpt")
    write_part(tables, landing, "headers", [{"TrxNo": 1, "RefNo": "A"}, {"TrxNo": 2, "RefNo": "A"}])
    write_part(tables, landing, "headers", [{"TrxNo": 3, "RefNo": "A"}])

    def run():
        stream = delivery.read_stream(spark, str(landing), delivery.source_schema("ivcr1"), max_files_per_trigger=1)
        delivery.append_with_batch_dedup(stream, specs.CREDIT_INVOICE, store, ckpt).awaitTermination()

    run()
    run()
    got = sorted(r["TrxNo"] for r in store.read("CreditInvoice_Table").collect())
    # Each micro-batch (one file) keeps its own last row per RefNo.
    assert got == [2, 3]


def test_streams_into_one_store_keep_all_their_rows(tables, spark, tmp_path):
    store = ReplicaStore(spark, str(tmp_path / "replica"))

    def deliver(source, spec, rows, name):
        landing = tmp_path / name
        tables.table(source, rows, 1).write.parquet(str(landing))
        stream = delivery.read_stream(spark, str(landing), delivery.source_schema(source))
        delivery.append_with_batch_dedup(stream, spec, store, str(tmp_path / f"{name}-checkpoint")).awaitTermination()

    deliver("ivcr1", specs.CREDIT_INVOICE, [{"TrxNo": 1, "RefNo": "A"}], "invoices")
    deliver("sacb1", specs.CUSTOMS_PRIVILEGE, [{"TrxNo": 5, "BookingNo": "B"}], "customs")
    deliver("ivcr1", specs.CREDIT_INVOICE, [{"TrxNo": 2, "RefNo": "B"}], "later-invoices")
    assert sorted(r["TrxNo"] for r in store.read(specs.CREDIT_INVOICE.target).collect()) == [1, 2]
    assert store.read(specs.CUSTOMS_PRIVILEGE.target).count() == 1
