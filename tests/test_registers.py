"""Reports that combine several document groups, on rows built by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from freightsync.plans import amendments, billing, customs, parties, reports, shipments
from freightsync.plans.specs import source_columns
from freightsync.sources.stores import FrameSources
from tests.tables import dec, ts


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_documents_are_those_that_dedup_keeps_out(tables):
    src = tables.sources(
        aiaw1=[
            {"TrxNo": 1, "JobNo": "J1", "AwbNo": "A1"},
            {"TrxNo": 2, "JobNo": "J1", "AwbNo": "A2 "},
            {"TrxNo": 3, "JobNo": "J1", "AwbNo": "A2"},
            {"TrxNo": 4, "JobNo": "J1", "AwbNo": "A3"},
            {"TrxNo": 5, "JobNo": None, "AwbNo": "  "},
        ],
        sibl1=[{"TrxNo": 1, "JobNo": "J1", "BlNo": "B1"}, {"TrxNo": 2, "JobNo": "J2", "BlNo": "B2"}],
    )
    assert found(reports.missing_documents(src)) == [("aiaw1", "A1", 1, 1), ("aiaw1", "A2", 2, 3)]
    assert found(reports.missing_documents(src, batch_size=3)) == [("aiaw1", "A1", 1, 1)]
    assert found(reports.missing_documents(src, batch_size=1)) == []


def test_register_keeps_the_latest_entry_and_counts_shipments_per_job(tables):
    src = tables.sources(
        aeaw1=[
            {"TrxNo": 1, "JobNo": "J1", "AwbNo": "A1", "CustomerName": "old"},
            {"TrxNo": 2, "JobNo": "J1 ", "AwbNo": "A1 ", "CustomerName": "new"},
            {"TrxNo": 3, "JobNo": "J1", "AwbNo": ""},
            {"TrxNo": 4, "JobNo": None, "AwbNo": "A1"},
            {"TrxNo": 5, "JobNo": " ", "AwbNo": "A1"},
        ],
        sibl1=[{"TrxNo": 2, "JobNo": "J1", "BlNo": "A1", "ConsigneeName": "C"}, {"TrxNo": 6, "JobNo": "J9", "BlNo": "B"}],
        jmjm1=[{"JobNo": "J1", "StatusCode": "USE"}, {"JobNo": "J9", "StatusCode": "DEL"}],
        jpnl1=[{"JobNo": "J1", "TotalSalesAmt": dec("5"), "TotalProfitAmt": dec("7.125")}, {"JobNo": "J1 ", "TotalProfitAmt": dec("9")}],
    )
    zero = ts("1900-01-01 00:00:00")
    assert found(shipments.shipment_register(src)) == [
        ("air export", 2, "J1 ", "A1 ", "new", None, None, None, 3, zero, Decimal("7.13")),
        ("air export", 3, "J1", None, None, None, None, None, 3, zero, Decimal("7.13")),
        ("air export", 4, None, "A1", None, None, None, None, None, None, None),
        ("air export", 5, None, "A1", None, None, None, None, None, None, None),
        ("sea import", 2, "J1", "A1", None, "C", None, None, 3, zero, Decimal("7.13")),
        ("sea import", 6, "J9", "B", None, None, None, None, 1, None, None),
    ]


def test_margins_count_the_last_amendment_once(tables):
    amounts = lambda total, vat: {"InvoiceAndVatLocalAmt": dec(total), "TotalLocalVatAmt": vat and dec(vat)}
    src = tables.sources(
        ivcr1=[
            {"TrxNo": 1, "RefNo": "R", "JobNo": "J1", **amounts("100", "7")},
            {"TrxNo": 2, "RefNo": "R ", "JobNo": "J1 ", **amounts("50.00001", None)},
            {"TrxNo": 3, "RefNo": "", "JobNo": "J1", **amounts("1", "0")},
            {"TrxNo": 4, "RefNo": None, "JobNo": " ", **amounts("2", "0")},
            {"TrxNo": 5, "RefNo": None, "JobNo": None, **amounts("3", "0")},
        ],
        plvi1=[{"TrxNo": 1, "RefNo": "R", "JobNo": "J1", "InvoiceAndVatLocalAmt": dec("20"), "VatAmt": dec("1")}],
        jpnl1=[{"JobNo": "J1", "TotalProfitAmt": None}, {"JobNo": "J1 ", "TotalProfitAmt": dec("-4")}, {"JobNo": "J2"}],
    )
    d = Decimal
    expected = [
        ("J1", d("51.00001"), d("19"), d("32.00001"), d("-4"), d("0")),
        ("J2", d("0"), d("0"), d("0"), d("0"), d("0")),
        (None, d("5"), d("0"), d("5"), None, None),
    ]
    assert found(billing.job_margins(src)) == [tuple(r) for r in sorted(expected, key=lambda r: str(r[0]) == "None")]
    assert found(billing.job_margins(src, "J1")) == expected[:1]


def test_open_items_of_a_ledger(spark):
    schema = "TrxNo long, RefNo string, CustomerName string, InvoiceOrChequeNo string, ApplyToInvoice string, LocalAmt decimal(18,5)"
    rows = [
        (1, "a", "Old", "I1", None, dec("10.005")),
        (2, "b", " ", "I1 ", "", dec("5")),
        (3, "c", "X", "C1", "I1", dec("-4")),
        (4, "d", "Y", "I2", None, dec("3")),
        (5, "e", "Y", "C2", "I2 ", dec("-3")),
        (6, "f", "Z", None, None, dec("1")),
        (7, "g", "Z", "C3", "I9", dec("-2")),
        (8, "h", "Z", "I8", None, None),
    ]
    d = Decimal
    assert found(billing.open_items(spark.createDataFrame(rows, schema))) == [
        ("I1", None, d("15.01"), d("-4.00"), d("11.01")),
        ("I9", None, d("0.00"), d("-2.00"), d("-2.00")),
        (None, "Z", d("1.00"), d("0.00"), d("1.00")),
    ]


def test_profit_parts_add_up_to_the_cent(tables):
    line = lambda key, number, weight: {key: number, "GrossWeight": weight and dec(weight)}
    src = tables.sources(
        aeaw1=[{"TrxNo": n, "JobNo": "J1", "AwbNo": f"A{n}"} for n in (1, 2)] + [{"TrxNo": 9, "JobNo": None, "AwbNo": "A1"}],
        aeaw2=[line("AwbNo", "A1 ", "0.5"), line("AwbNo", "A1", "0.5"), line("AwbNo", "A2", "1"), line("AwbNo", "A2", "-7")],
        sibl1=[{"TrxNo": 1, "JobNo": "J1 ", "BlNo": "B1", "MasterGrossWeight": dec("1")}],
        sebl1=[{"TrxNo": n, "JobNo": "J2", "BlNo": None} for n in (5, 6, 7)] + [{"TrxNo": 8, "JobNo": "J3", "BlNo": "B"}],
        sebl2=[line("BlNo", None, "5"), line("BlNo", "B", None)],
        jmjm1=[{"JobNo": "J1", "StatusCode": "USE"}, {"JobNo": "J2", "StatusCode": "USE"}],
        jpnl1=[{"JobNo": "J1", "TotalProfitAmt": dec("100")}, {"JobNo": "J2", "TotalProfitAmt": dec("-0.05")}],
    )
    d = Decimal
    got = {(r["mode"], r["TrxNo"]): (r["weight"], r["profit"]) for r in shipments.shipment_profit(src).collect()}
    assert got == {
        ("air export", 1): (d(1), d("33.34")),
        ("air export", 2): (d(1), d("33.33")),
        ("sea import", 1): (d(1), d("33.33")),
        ("air export", 9): (d(1), None),
        ("sea export", 5): (d(0), d("-0.02")),
        ("sea export", 6): (d(0), d("-0.02")),
        ("sea export", 7): (d(0), d("-0.01")),
        ("sea export", 8): (d(0), None),
    }


def test_left_over_cents_go_to_the_parts_that_lost_most(tables):
    weights = {1: "1", 2: "2", 3: "4"}
    src = tables.sources(
        aiaw1=[{"TrxNo": n, "JobNo": "J", "AwbNo": f"A{n}", "ChargeWeight": dec(w)} for n, w in weights.items()],
        jmjm1=[{"JobNo": "J", "StatusCode": "USE"}],
        jpnl1=[{"JobNo": "J", "TotalProfitAmt": dec("0.10")}],
    )
    # Of 10 cents: 1.43, 2.86 and 5.71.
    got = {r["TrxNo"]: r["profit"] for r in shipments.shipment_profit(src).collect()}
    assert got == {1: Decimal("0.01"), 2: Decimal("0.03"), 3: Decimal("0.06")}


def test_cube_counts_an_invoice_once_in_each_subtotal(tables):
    bill = lambda n, ref, day, party: {"TrxNo": n, "RefNo": ref, "EtdDate": day and ts(day), "BillingPartyCode": party}
    item = lambda n, code, amount: {"TrxNo": n, "LineItemNo": 1, "ItemCode": code, "LocalAmt": amount and dec(amount)}
    src = tables.sources(
        ivcr1=[
            bill(1, "R", "2024-01-05", "X"),
            bill(2, "R ", "2024-01-31 23:59:59", "X "),
            bill(3, "", "1900-01-01", " "),
            bill(4, None, None, None),
        ],
        ivcr2=[item(1, "F", "99"), item(2, "F", "1.5"), item(2, "F ", "1.5"), item(2, " ", None), item(3, "F", "-4")],
    )
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in billing.billing_cube(src).collect()}
    january = ts("2024-01-01").date()
    d = Decimal
    assert rows[("", None, None, None)] == (2, 4, d("-1"))
    assert rows[("charge", None, None, "F")] == (2, 3, d("-1"))
    assert rows[("charge", None, None, None)] == (1, 1, d("0"))
    assert rows[("month", january, None, None)] == (1, 3, d("3"))
    assert rows[("month,customer", None, None, None)] == (1, 1, d("-4"))
    assert rows[("month,customer,charge", january, "X", "F")] == (1, 2, d("3"))
    assert len(rows) == 1 + 3 * 2 + 2 + 3 + 3 + 3
    assert billing.billing_cube(tables.sources()).count() == 0


def test_log_compares_each_version_with_the_one_before(tables):
    src = tables.sources(
        plvi1=[
            {"TrxNo": 3, "RefNo": "R ", "JobNo": "J", "VatAmt": dec("-0.5"), "InvoiceDate": ts("2024-01-31 08:00:00")},
            {"TrxNo": 1, "RefNo": "R", "JobNo": " ", "VatAmt": None, "InvoiceDate": ts("1900-01-01")},
            {"TrxNo": 7, "RefNo": "R", "JobNo": "J ", "VatAmt": dec("-0.5"), "InvoiceDate": ts("2024-01-31 08:00:00.25")},
            {"TrxNo": 8, "RefNo": "r", "JobNo": "other"},
            {"TrxNo": 9, "RefNo": " ", "JobNo": "no key"},
            {"TrxNo": 10, "RefNo": " ", "JobNo": "no key either"},
        ],
        ivcr1=[{"TrxNo": 4, "RefNo": "R", "JobNo": "other table"}],
        aeaw1=[
            {"TrxNo": 1, "JobNo": "J", "AwbNo": "A", "Pcs": dec("0")},
            {"TrxNo": 2, "JobNo": "J", "AwbNo": "A ", "Pcs": None, "DestName": ""},
            {"TrxNo": 3, "JobNo": "J", "AwbNo": None, "DestName": "no key"},
            {"TrxNo": 4, "JobNo": "J", "AwbNo": "A", "DestName": "BKK"},
        ],
    )
    assert found(amendments.amendment_log(src)) == [
        ("aeaw1", 4, 2, "DestName", None, "BKK"),
        ("plvi1", 3, 1, "InvoiceDate", None, "2024-01-31 08:00:00.000000"),
        ("plvi1", 3, 1, "JobNo", None, "J"),
        ("plvi1", 3, 1, "VatAmt", "0.00000", "-0.50000"),
        ("plvi1", 7, 3, "InvoiceDate", "2024-01-31 08:00:00.000000", "2024-01-31 08:00:00.250000"),
        ("plvi1", 7, 3, "JobNo", "J", "J "),
    ]


def test_versions_are_compared_without_a_broadcast_of_whole_rows(spark):
    value = lambda name, kind: F.col("id") if name == "TrxNo" else F.lit("A" if kind == "string" else None)
    rows = lambda table: spark.range(3).select(*[value(*c).cast(c[1]).alias(c[0]) for c in source_columns(table)])
    log = amendments.amendment_log(FrameSources({table: rows(table) for table in amendments.DOCUMENT_KEYS}))
    plan = log._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert [line for line in plan if "BroadcastHashJoin" in line and "_seq_part" not in line] == []


def test_customs_check_takes_the_last_entry_and_the_first_approval(tables):
    approval = lambda n, booking, day, privilege=None: {
        "TrxNo": n, "BookingNo": booking, "ApproveDateTime": day and ts(day), "CustomsPrivilege": privilege
    }
    src = tables.sources(
        aeaw1=[
            {"TrxNo": 1, "BookingNo": "K1", "AwbNo": "old"},
            {"TrxNo": 2, "BookingNo": "K1 ", "AwbNo": "A1"},
            {"TrxNo": 3, "BookingNo": "K2", "AwbNo": None},
            {"TrxNo": 4, "BookingNo": " ", "AwbNo": "A1"},
        ],
        aecs1=[{"AwbNo": "A1 ", "CSFlightDate": ts(t)} for t in ("2024-05-02 01:00:00", "2024-05-03", "1900-01-01")]
        + [{"AwbNo": "old", "CSFlightDate": ts("2024-01-01")}, {"AwbNo": None, "CSFlightDate": ts("2024-01-01")}],
        sebl1=[{"TrxNo": 1, "BookingNo": "K1", "EtdDate": ts("2024-05-01")}, {"TrxNo": 2, "BookingNo": "K3"}],
        sacb1=[
            approval(1, "K1", "2024-05-02 23:00:00", "P"),
            approval(2, "K1", None, " "),
            approval(3, "K2", "2024-05-02"),
            approval(4, None, "2024-05-02"),
        ],
    )
    day, approved = ts("2024-05-02 01:00:00"), ts("2024-05-02 23:00:00")
    assert found(customs.export_customs_check(src)) == [
        ("air", "K1", 2, day, 2, approved, None, "in time"),
        ("air", "K2", 3, None, 1, ts("2024-05-02"), None, "undated"),
        ("sea", "K1", 1, ts("2024-05-01"), 2, approved, None, "late"),
        ("sea", "K3", 2, None, 0, None, None, "missing"),
    ]


def test_parties_are_told_apart_by_letters_marks_and_numbers(tables):
    src = tables.sources(
        jmjm2=[{"JobNo": "J", "LineItemNo": k, "CustomerName": name} for k, name in enumerate(["abc CO.LTD", None, " .-", ""])],
        aeaw1=[
            {"TrxNo": 1, "CustomerName": "ABC Co., Ltd.", "ConsigneeName": "ABC Co., Ltd.", "ShipperName": "Müller"},
            {"TrxNo": 2, "DeliveryAgentName": "Muller", "ShipperName": "MÜLLER"},
        ],
        sebk1=[{"BookingNo": "B", "BookingCustomerName": "กำไร 1"}] * 2,
        sibl1=[{"TrxNo": 1, "NotifyName": "กำไร(1)"}],
        plvx1=[{"RefNo": "R", "VendorName": "abc co ltd"}],
    )
    assert found(parties.party_directory(src)) == [
        ("abccoltd", "ABC Co., Ltd.", 3, 2, 1, 0, 0, 0, 1),
        ("muller", "Muller", 1, 0, 0, 0, 1, 0, 0),
        ("müller", "MÜLLER", 2, 0, 0, 2, 0, 0, 0),
        ("กำไร1", "กำไร 1", 2, 2, 0, 0, 0, 1, 0),
    ]


def test_vendor_balances_count_each_receipt_of_an_amended_invoice_once(tables):
    src = tables.sources(
        plvi1=[{"TrxNo": 1, "RefNo": "R1"}, {"TrxNo": 2, "RefNo": "R1 "}, {"TrxNo": 3, "RefNo": " "}, {"TrxNo": 4, "RefNo": None}],
        plvx1=[
            {"RefNo": "R1 ", "VendorName": "A Co.", "CurrCode": "THB", "TotalStdAmt": dec("100"), "TotalVatAmt": dec("7"), "PaidAmt": dec("50")},
            {"RefNo": "R1", "VendorName": "a co", "CurrCode": "THB ", "TotalZeroAmt": dec("1"), "PaidAmt": None},
            {"RefNo": "R1", "VendorName": "a co", "CurrCode": "", "PaidAmt": dec("2")},
            {"RefNo": "R1", "VendorName": " ", "CurrCode": "USD", "TotalExmAmt": dec("3")},
            {"RefNo": "R2", "VendorName": "A Co.", "TotalStdAmt": dec("9")},
            {"RefNo": None, "VendorName": "A Co.", "TotalStdAmt": dec("9")},
            {"RefNo": " ", "VendorName": "A Co.", "TotalStdAmt": dec("9")},
        ],
    )
    n = lambda x: Decimal(x).quantize(Decimal("0.00001"))
    assert found(billing.vendor_balances(src)) == [
        ("aco", "THB", "A Co.", 2, n(108), n(50), n(58)),
        ("aco", None, "a co", 1, n(0), n(2), n(-2)),
        (None, "USD", None, 1, n(3), n(0), n(3)),
    ]
