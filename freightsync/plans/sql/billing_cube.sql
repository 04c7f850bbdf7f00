WITH invoices AS (
    SELECT TrxNo, EtdDate, BillingPartyCode
    FROM ivcr1
    QUALIFY coalesce(rtrim(RefNo, ' '), '') = '' OR TrxNo = max(TrxNo) OVER (PARTITION BY rtrim(RefNo, ' '))
), billed AS (
    SELECT i.TrxNo,
           CAST(date_trunc('month', nullif(EtdDate, TIMESTAMP '1900-01-01')) AS DATE) AS month,
           nullif(rtrim(BillingPartyCode, ' '), '') AS customer,
           nullif(rtrim(ItemCode, ' '), '') AS charge,
           coalesce(LocalAmt, 0) AS amount
    FROM invoices i JOIN ivcr2 l ON l.TrxNo = i.TrxNo
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                      CASE WHEN grouping(customer) = 0 THEN 'customer' END,
                      CASE WHEN grouping(charge) = 0 THEN 'charge' END) AS grouped_by,
       month, customer, charge,
       count(DISTINCT TrxNo) AS invoices, count(*) AS lines, sum(amount) AS amount
FROM billed
GROUP BY CUBE (month, customer, charge)
HAVING count(*) > 0
