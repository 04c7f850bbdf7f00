"""Loads of the import, purchase, receipt and ledger groups, on rows built by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from freightsync.plans import specs
from freightsync.plans.loads import detail_batch, header_batch, key_range
from freightsync.sources.stores import FrameSources
from tests.tables import dec, ts


def picked(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy(*columns[:2]).collect()]


def test_air_import_keeps_the_last_waybill_of_a_job(tables):
    src = tables.sources(
        aiaw1=[
            {"TrxNo": 1, "JobNo": "J1", "AwbNo": "A1"},
            {"TrxNo": 3, "JobNo": None, "AwbNo": "A3"},
            {"TrxNo": 2, "JobNo": "J1", "HAwbNo": "  ", "JobDate": ts("1900-01-01"), "ChargeWeight": dec("1.005")},
            {"TrxNo": 4, "JobNo": None, "AwbNo": "A4 "},
        ]
    )
    got = picked(header_batch(specs.AIR_IMPORT_AWB, src), "TrxNo", "JobNo", "AwbNo", "HAwbNo", "JobDate", "ChargeWeight")
    assert got == [(2, "J1", None, None, None, Decimal("1.01")), (4, None, "A4 ", None, None, Decimal("0.00"))]


def test_sea_import_takes_twenty_rows_and_their_lines(tables, spark):
    lines = spark.createDataFrame(
        [(t, 1, "", "C1", "20GP", None) for t in (1, 20, 20, 21)],
        "TrxNo long, LineItemNo int, GoodsDescription01 string, ContainerNo string, ContainerType string, SealNo string",
    )
    headers = tables.sources(sibl1=[{"TrxNo": t, "JobNo": f"J{max(t, 2)}"} for t in range(1, 31)])
    src = FrameSources({"sibl2": lines}, headers)
    batch = header_batch(specs.SEA_IMPORT_BL, src)
    assert [t for t, _ in picked(batch, "TrxNo", "JobNo")] == list(range(2, 21))
    got = detail_batch(specs.SEA_IMPORT_CARGO, batch, src).collect()
    assert [tuple(r) for r in got] == [(20, 1, None, "C1", "20GP", None)] * 2


def test_vendor_invoices_fan_out_on_instalments(tables, spark):
    src = tables.sources(
        plvi1=[{"TrxNo": 1, "RefNo": "R1"}, {"TrxNo": 2, "RefNo": "R2 "}, {"TrxNo": 3, "RefNo": "R1"}],
        plvx1=[
            {"RefNo": "R1 ", "VendorVatReceiptNo": "V1", "PaidAmt": dec("5")},
            {"RefNo": "R1", "VendorVatReceiptNo": "V2", "PaidAmt": None},
        ],
    )
    columns = ("TrxNo", "RefNo", "VendorVatReceiptNo", "PaidAmt")
    zero = Decimal("0.00")
    assert picked(header_batch(specs.VENDOR_INVOICE, src), *columns) == [(2, "R2 ", None, zero), (3, "R1", "V2", zero)]
    # Two slots end within the first invoice, so its last row is the only one.
    assert picked(header_batch(specs.VENDOR_INVOICE, src, None, 2), *columns) == [(1, "R1", "V2", zero)]
    lines = spark.createDataFrame(
        [(3, 2, "x", " ", dec("1.115"), "THB", None, None, None, "V7"), (9, 1, "x", "", None, "", None, None, None, "")],
        "TrxNo long, LineItemNo int, ItemCode string, Description string, Amt decimal(18,5), CurrCode string,"
        " LocalAmt decimal(18,5), Qty decimal(18,5), VatAmt decimal(18,5), VatCode string",
    )
    got = detail_batch(specs.VENDOR_INVOICE_DETAIL, header_batch(specs.VENDOR_INVOICE, src), FrameSources({"plvi2": lines}))
    assert [tuple(r) for r in got.collect()] == [(3, 2, "x", None, Decimal("1.12"), "THB", zero, zero, zero, "V7")]


def test_receipts_and_the_invoices_they_pay(spark):
    names = [c.name for c in specs.CUSTOMER_RECEIPT.columns]
    kinds = {"TrxNo": "long", "ReceiptLocalAmt": "decimal(18,5)", "ReceiptDate": "timestamp_ntz"}
    schema = ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names)
    rows = [{"TrxNo": t, "RefNo": r, "PayMode": " ", "ReceiptDate": ts("2024-05-01")} for t, r in ((1, "A"), (2, "A"), (3, "B"))]
    receipts = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
    lines = spark.createDataFrame(
        [(2, 1, None, "x", "I1", 77, dec("8")), (2, 2, None, "x", "I2", None, None), (1, 1, None, "x", "I1", 5, None)],
        "TrxNo long, LineItemNo int, Description string, AccCode string, PaidInvoiceNo string, PaidInvoiceTrxNo long,"
        " ReceiptLocalAmt decimal(18,5)",
    )
    src = FrameSources({"slcr1": receipts, "slcr2": lines})
    batch = header_batch(specs.CUSTOMER_RECEIPT, src)
    assert picked(batch, "TrxNo", "RefNo", "PayMode") == [(2, "A", None), (3, "B", None)]
    got = picked(detail_batch(specs.CUSTOMER_RECEIPT_DETAIL, batch, src), "TrxNo", "LineItemNo", "PaidInvoiceTrxNo")
    assert got == [(2, 1, Decimal("77.00")), (2, 2, Decimal("0.00"))]


@pytest.mark.parametrize("high", ["B", "B\x01", "B C"])
def test_the_range_of_a_batch_passes_all_its_keys(spark, high):
    keys = spark.createDataFrame([("A",), ("A  ",), ("B",), ("B   ",), (high + " ",), ("0",), (None,), ("C",)], "k string")
    passed = [r["k"] for r in keys.where(key_range(keys["k"], "A", high)).collect()]
    assert {"A", "A  ", "B", "B   ", high + " "} <= set(passed) and "0" not in passed
