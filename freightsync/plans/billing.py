"""Reports on what was billed, paid and earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightsync.functions.clean import blank_to_null, rounded_measure, trimmed_key
from freightsync.plans.parties import party_key
from freightsync.sources.stores import Sources, scan_query

# Invoices with one reference are amendments of each other, and the last one counts.  Invoices
# without a reference are groups of one, so no task gets all of them.
JOB_MARGINS = """
WITH sales AS (
    SELECT nullif(rtrim(JobNo), '') AS job_no,
           coalesce(InvoiceAndVatLocalAmt, 0) - coalesce(TotalLocalVatAmt, 0) AS amount,
           row_number() OVER (
               PARTITION BY nullif(rtrim(RefNo), ''), CASE WHEN coalesce(rtrim(RefNo), '') = '' THEN TrxNo END
               ORDER BY TrxNo DESC
           ) AS nth
    FROM {ivcr1}
), costs AS (
    SELECT nullif(rtrim(JobNo), '') AS job_no,
           coalesce(InvoiceAndVatLocalAmt, 0) - coalesce(VatAmt, 0) AS amount,
           row_number() OVER (
               PARTITION BY nullif(rtrim(RefNo), ''), CASE WHEN coalesce(rtrim(RefNo), '') = '' THEN TrxNo END
               ORDER BY TrxNo DESC
           ) AS nth
    FROM {plvi1}
), entries AS (
    SELECT job_no, amount AS sales, NULL AS costs, NULL AS profit FROM sales WHERE nth = 1
    UNION ALL
    SELECT job_no, NULL, amount, NULL FROM costs WHERE nth = 1
    UNION ALL
    SELECT nullif(rtrim(JobNo), ''), NULL, NULL, coalesce(TotalProfitAmt, 0) FROM {jpnl1}
), jobs AS (
    SELECT job_no,
           CAST(coalesce(sum(sales), 0) AS DECIMAL(28,5)) AS sales,
           CAST(coalesce(sum(costs), 0) AS DECIMAL(28,5)) AS costs,
           CAST(min(profit) AS DECIMAL(18,5)) AS summary_low,
           CAST(max(profit) AS DECIMAL(18,5)) AS summary_high
    FROM entries
    WHERE :job_no IS NULL OR job_no = :job_no
    GROUP BY job_no
)
SELECT job_no, sales, costs, CAST(sales - costs AS DECIMAL(28,5)) AS margin, summary_low, summary_high FROM jobs
"""


def job_margins(sources: Sources, job_no: str | None = None) -> DataFrame:
    """Sales, costs and margin of each job by its current invoices, and the range of its stored profits.

    Amounts exclude VAT.  With `job_no` (no trailing spaces) only that job is looked at.
    """
    return scan_query(sources, ["ivcr1", "plvi1", "jpnl1"], JOB_MARGINS, {"job_no": job_no})


# Lines are summed per invoice first, with and without their charge.  Each invoice is then one row
# in every group, so counting rows counts invoices and no group has to collect their numbers.
BILLING_CUBE = """
WITH invoices AS (
    SELECT TrxNo,
           CAST(trunc(nullif(EtdDate, TIMESTAMP_NTZ '1900-01-01 00:00:00'), 'MONTH') AS DATE) AS month,
           nullif(rtrim(BillingPartyCode), '') AS customer,
           row_number() OVER (
               PARTITION BY nullif(rtrim(RefNo), ''), CASE WHEN coalesce(rtrim(RefNo), '') = '' THEN TrxNo END
               ORDER BY TrxNo DESC
           ) AS nth
    FROM {ivcr1}
), charges AS (
    SELECT TrxNo, nullif(rtrim(ItemCode), '') AS charge, coalesce(LocalAmt, 0) AS amount FROM {ivcr2}
), billed AS (
    SELECT TrxNo, charge, grouping(charge) = 0 AS by_charge, count(*) AS lines, sum(amount) AS amount
    FROM charges
    GROUP BY GROUPING SETS ((TrxNo, charge), (TrxNo))
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                      CASE WHEN grouping(customer) = 0 THEN 'customer' END,
                      CASE WHEN by_charge THEN 'charge' END) AS grouped_by,
       month, customer, charge,
       count(*) AS invoices,
       sum(lines) AS lines,
       CAST(sum(amount) AS DECIMAL(28,5)) AS amount
FROM billed JOIN invoices USING (TrxNo)
WHERE nth = 1
GROUP BY GROUPING SETS ((by_charge, charge), (by_charge, charge, month), (by_charge, charge, customer),
                        (by_charge, charge, month, customer))
"""


def billing_cube(sources: Sources) -> DataFrame:
    """Billed amounts of current invoices for every combination of month, customer and charge, with all subtotals.

    grouped_by names the dimensions of a row; the others are NULL there.
    """
    return scan_query(sources, ["ivcr1", "ivcr2"], BILLING_CUBE)


def open_items(ledger: DataFrame) -> DataFrame:
    """Invoices of a sales ledger whose receipts and credits do not add up to what was billed.

    A row that names an invoice in ApplyToInvoice settles it; any other row bills the
    invoice it is numbered by.  Rows without a number count together.
    """
    settles = blank_to_null(F.col("ApplyToInvoice")).isNotNull()
    number = F.when(settles, F.col("ApplyToInvoice")).otherwise(F.col("InvoiceOrChequeNo"))
    rows = ledger.select(
        trimmed_key(blank_to_null(number)).alias("invoice_no"),
        settles.alias("settles"),
        rounded_measure(F.col("LocalAmt")).alias("amount"),
        F.struct("TrxNo", blank_to_null(F.col("CustomerName")).alias("name")).alias("bill"),
    )
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    return (
        rows.groupBy("invoice_no")
        .agg(
            F.max(F.when(~F.col("settles"), F.col("bill"))).alias("bill"),
            total(~F.col("settles")).alias("billed"),
            total(F.col("settles")).alias("settled"),
        )
        .select(
            "invoice_no",
            F.col("bill.name").alias("customer_name"),
            "billed",
            "settled",
            (F.col("billed") + F.col("settled")).cast("decimal(28,2)").alias("open_amount"),
        )
        .where(F.col("open_amount") != 0)
    )


def vendor_balances(sources: Sources) -> DataFrame:
    """What the VAT receipts of each vendor add up to, what was paid on them, and what is still owed, by currency.

    Receipts count if the vendor invoice they refer to exists, however often it was amended;
    a missing payment is 0.  Vendors are told apart as in the party directory, under the first
    of their spellings by code point; receipts without a name count together.
    """
    reference = trimmed_key(blank_to_null(F.col("RefNo"))).alias("reference")
    amount = lambda *names: sum((F.coalesce(F.col(c), F.lit(0)) for c in names), F.lit(0)).cast("decimal(24,5)")
    receipts = sources.table("plvx1").select(
        reference,
        F.nullif(party_key(F.col("VendorName")), F.lit("")).alias("vendor_key"),
        F.col("VendorName").alias("name"),
        trimmed_key(blank_to_null(F.col("CurrCode"))).alias("currency"),
        amount("TotalExmAmt", "TotalStdAmt", "TotalVatAmt", "TotalZeroAmt").alias("due"),
        amount("PaidAmt").alias("paid"),
    )
    total = lambda c: F.sum(c).cast("decimal(28,5)")
    return (
        receipts.join(sources.table("plvi1").select(reference), "reference", "left_semi")
        .groupBy("vendor_key", "currency")
        .agg(
            F.min(F.when(F.col("vendor_key").isNotNull(), F.col("name"))).alias("vendor_name"),
            F.count("*").alias("receipts"),
            total("due").alias("due"),
            total("paid").alias("paid"),
        )
        .withColumn("owed", (F.col("due") - F.col("paid")).cast("decimal(28,5)"))
    )
