WITH receipts AS (
    SELECT
        nullif(regexp_replace(lower(VendorName), '[^\p{L}\p{M}\p{N}]', '', 'g'), '') AS vendor_key,
        VendorName AS name,
        nullif(rtrim(CurrCode, ' '), '') AS currency,
        coalesce(TotalExmAmt, 0) + coalesce(TotalStdAmt, 0) + coalesce(TotalVatAmt, 0) + coalesce(TotalZeroAmt, 0) AS due,
        coalesce(PaidAmt, 0) AS paid
    FROM plvx1
    WHERE rtrim(RefNo, ' ') != '' AND rtrim(RefNo, ' ') IN (SELECT rtrim(RefNo, ' ') FROM plvi1 WHERE RefNo IS NOT NULL)
)
SELECT
    vendor_key,
    currency,
    min(name) FILTER (vendor_key IS NOT NULL) AS vendor_name,
    count(*) AS receipts,
    sum(due) AS due,
    sum(paid) AS paid,
    sum(due) - sum(paid) AS owed
FROM receipts
GROUP BY vendor_key, currency
