"""Single batches of the loads, case by case, on rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest

from freightsync.plans import specs
from freightsync.plans.drains import header_drain
from freightsync.plans.loads import detail_batch, header_batch, job_master_batch
from tests.tables import dec, ts


def trx(df):
    return sorted(r["TrxNo"] for r in df.collect())


def test_first_load_takes_key_zero_and_late_rows_are_skipped(tables):
    src = tables.sources(ivcr1=[{"TrxNo": t, "RefNo": f"R{t}"} for t in (0, 1, 4, 6)])
    assert trx(header_batch(specs.CREDIT_INVOICE, src, None)) == [0, 1, 4, 6]
    # With the mark at 5 the late row 4 is never picked up.
    assert trx(header_batch(specs.CREDIT_INVOICE, src, 5)) == [6]


def test_batch_local_dedup_depends_on_batch_size(tables):
    src = tables.sources(ivcr1=[{"TrxNo": 1, "RefNo": "A"}, {"TrxNo": 2, "RefNo": "B"}, {"TrxNo": 3, "RefNo": "A"}])
    assert trx(header_batch(specs.CREDIT_INVOICE, src, None, 2)) == [1, 2]
    assert trx(header_batch(specs.CREDIT_INVOICE, src, 2, 2)) == [3]
    assert trx(header_batch(specs.CREDIT_INVOICE, src, None, 3)) == [2, 3]


def test_refno_compares_exactly(tables):
    rows = [{"TrxNo": 1, "RefNo": "A"}, {"TrxNo": 2, "RefNo": "A "}, {"TrxNo": 3, "RefNo": None}, {"TrxNo": 4, "RefNo": None}]
    src = tables.sources(ivcr1=rows)
    assert trx(header_batch(specs.CREDIT_INVOICE, src, None)) == [1, 2, 4]


def test_chained_dedup_per_job_then_waybill(tables):
    rows = [(1, "J1", "A"), (2, "J2", "B"), (3, "J2", "A"), (4, "J3", "C"), (5, "J4", "C"), (6, "J4", "D")]
    src = tables.sources(aeaw1=[{"TrxNo": t, "JobNo": j, "AwbNo": a} for t, j, a in rows])
    assert trx(header_batch(specs.AIR_EXPORT_AWB, src, None, None)) == [3, 4, 6]


def test_fan_out_uses_batch_slots_and_keeps_last_flight(tables):
    src = tables.sources(
        aeaw1=[{"TrxNo": t, "JobNo": f"J{t}", "AwbNo": f"A{t}"} for t in (1, 2, 3)],
        # A trailing space on the key still matches.
        aecs1=[{"AwbNo": "A1 ", "FlightNo": "F1", "KNetAmt": dec("1.005")}, {"AwbNo": "A1", "FlightNo": "F2"}],
    )
    got = header_batch(specs.AIR_EXPORT_AWB, src, None, 3).orderBy("TrxNo").collect()
    assert [(r["TrxNo"], r["FlightNo"]) for r in got] == [(1, "F2"), (2, None)]
    # The unmatched header gets NULL text and 0.00 measures from the enrichment side.
    assert got[1]["KNetAmt"] == Decimal("0.00")
    assert trx(header_batch(specs.AIR_EXPORT_AWB, src, 2, 3)) == [3]


def test_blank_bl_numbers_collapse_and_only_issued_bls_bring_cargo(tables):
    src = tables.sources(
        sebl1=[{"TrxNo": 1, "JobNo": "J1", "BlNo": ""}, {"TrxNo": 2, "JobNo": "J2", "BlNo": None}, {"TrxNo": 3, "JobNo": "J3", "BlNo": "B1"}],
        sebl2=[
            {"BlNo": "", "LineItemNo": 1},
            {"BlNo": None, "LineItemNo": 2},
            {"BlNo": "B1  ", "LineItemNo": 3},
            {"BlNo": "b1", "LineItemNo": 4},
        ],
    )
    headers = header_batch(specs.SEA_EXPORT_BL, src, None)
    assert trx(headers) == [2, 3]
    lines = detail_batch(specs.SEA_EXPORT_CARGO, headers, src, bound=10).collect()
    assert [(r["BlNo"], r["LineItemNo"]) for r in lines] == [("B1  ", 3)]


def test_lines_of_dropped_headers_do_not_load(tables):
    src = tables.sources(
        ivcr1=[{"TrxNo": 1, "RefNo": "A"}, {"TrxNo": 2, "RefNo": "A"}],
        ivcr2=[{"TrxNo": 1, "LineItemNo": 1}, {"TrxNo": 2, "LineItemNo": 1}, {"TrxNo": 2, "LineItemNo": 1}],
    )
    headers = header_batch(specs.CREDIT_INVOICE, src, None)
    lines = detail_batch(specs.CREDIT_INVOICE_DETAIL, headers, src, bound=10).collect()
    # Repeated source lines stay repeated.
    assert [(r["TrxNo"], r["LineItemNo"]) for r in lines] == [(2, 1), (2, 1)]


def test_empty_batch_gives_no_lines(tables):
    src = tables.sources(ivcr1=[{"TrxNo": 1, "RefNo": "A"}], ivcr2=[{"TrxNo": 1, "LineItemNo": 1}])
    headers = header_batch(specs.CREDIT_INVOICE, src, 1)
    assert headers.count() == 0
    assert detail_batch(specs.CREDIT_INVOICE_DETAIL, headers, src, bound=10).count() == 0


def test_customs_keeps_blank_booking_keys_apart(tables):
    rows = [
        {"TrxNo": 1, "BookingNo": ""},
        {"TrxNo": 2, "BookingNo": "  "},
        {"TrxNo": 3, "BookingNo": None},
        {"TrxNo": 4, "BookingNo": ""},
        {"TrxNo": 5, "BookingNo": "SB1", "ApproveDateTime": ts("1900-01-01 00:00:00")},
    ]
    got = header_batch(specs.CUSTOMS_PRIVILEGE, tables.sources(sacb1=rows), None).orderBy("TrxNo").collect()
    assert [r["TrxNo"] for r in got] == [2, 4, 5]
    assert got[-1]["ApproveDateTime"] is None


def jobs(*codes):
    return [{"JobNo": f"J{i}", "StatusCode": s} for i, s in enumerate(codes, start=1)]


def test_job_master_offset_cursor_drifts_and_key_cursor_does_not(tables, spark):
    src = tables.sources(jmjm1=jobs("USE", "DEL", "USE", "USE", "USE"))

    def run(mark, loaded=None):
        df = job_master_batch(specs.JOB_MASTER, src, mark, skip=0, batch_size=2, loaded=loaded)
        return [(r["JobNo"], r["id"]) for r in df.orderBy("id").collect()]

    assert run(None) == [("J1", 1), ("J3", 2)]
    assert run(2) == [("J3", 3), ("J4", 4)]
    loaded = spark.createDataFrame([("J1",), ("J3",)], "JobNo string")
    assert run(2, loaded) == [("J4", 3), ("J5", 4)]


def test_job_master_cleaning_and_fan_out(tables):
    src = tables.sources(
        jmjm1=[{"JobNo": "J1", "StatusCode": "USE"}, {"JobNo": "J2", "StatusCode": None}, {"JobNo": "J3", "StatusCode": "del"}],
        jpnl1=[{"JobNo": "J1", "TotalCBM": dec("2")}, {"JobNo": "J1 ", "TotalCBM": dec("1")}],
    )
    got = job_master_batch(specs.JOB_MASTER, src, None, skip=0).orderBy("id").collect()
    assert [(r["JobNo"], r["TotalCBM"], r["id"]) for r in got] == [
        ("J1", Decimal("1.00"), 1),
        ("J1", Decimal("2.00"), 2),
        ("J3", Decimal("0.00"), 3),
    ]
    assert got[0]["JobType"] == "" and got[0]["JobDate"] == ts("1900-01-01 00:00:00")


def test_measures_of_rows_outside_the_batch_never_fail_a_load(tables):
    huge = dec("9999999999999.00000")
    src = tables.sources(
        aeaw1=[{"TrxNo": 1, "JobNo": "J1", "AwbNo": "A"}],
        aecs1=[{"AwbNo": "A", "KNetAmt": dec("1.00500")}, {"AwbNo": "unknown", "KNetAmt": huge}],
        jmjm1=[{"JobNo": "A1", "StatusCode": "USE"}, {"JobNo": "A2", "StatusCode": "DEL"}],
        jpnl1=[{"JobNo": "A1", "TotalCBM": dec("2.00000")}, {"JobNo": "A2", "TotalCBM": huge}],
    )
    for n in (10, 100_001, None):
        assert trx(header_batch(specs.AIR_EXPORT_AWB, src, None, n)) == [1]
        assert job_master_batch(specs.JOB_MASTER, src, skip=0, batch_size=n).count() == 1
    assert trx(header_drain(specs.AIR_EXPORT_AWB, src, 10)) == [1]


def test_a_measure_of_the_batch_that_does_not_fit_fails_the_load(tables):
    rows = [{"AwbNo": "A", "KNetAmt": dec("9999999999999.00000")}, {"AwbNo": "A", "KNetAmt": dec("1.00000")}]
    src = tables.sources(aeaw1=[{"TrxNo": 1, "JobNo": "J1", "AwbNo": "A"}], aecs1=rows)
    for n in (10, None):
        with pytest.raises(Exception, match="does not fit"):
            header_batch(specs.AIR_EXPORT_AWB, src, None, n).collect()
