-- Whole credit invoice backlog as one batch, then dedup.
WITH batch AS (
    SELECT
        h.TrxNo AS TrxNo,
        h.RefNo AS RefNo,
        CASE WHEN rtrim(h.JobNo, ' ') <> '' THEN h.JobNo END AS JobNo,
        CASE WHEN rtrim(h.InvoiceNo, ' ') <> '' THEN h.InvoiceNo END AS InvoiceNo,
        CASE WHEN rtrim(h.ApplyToInvoice, ' ') <> '' THEN h.ApplyToInvoice END AS ApplyToInvoice,
        CASE WHEN rtrim(h.AccCode, ' ') <> '' THEN h.AccCode END AS AccCode,
        CASE WHEN rtrim(h.BankCode, ' ') <> '' THEN h.BankCode END AS BankCode,
        CASE WHEN rtrim(h.AwbOrBlNo, ' ') <> '' THEN h.AwbOrBlNo END AS AwbOrBlNo,
        CASE WHEN rtrim(h.BillingPartyCode, ' ') <> '' THEN h.BillingPartyCode END AS BillingPartyCode,
        CASE WHEN rtrim(h.CustomerName, ' ') <> '' THEN h.CustomerName END AS CustomerName,
        CASE WHEN rtrim(h.OriginName, ' ') <> '' THEN h.OriginName END AS OriginName,
        CASE WHEN rtrim(h.PortOfLoadingName, ' ') <> '' THEN h.PortOfLoadingName END AS PortOfLoadingName,
        CASE WHEN rtrim(h.DestName, ' ') <> '' THEN h.DestName END AS DestName,
        CASE WHEN rtrim(h.PortOfDischargeName, ' ') <> '' THEN h.PortOfDischargeName END AS PortOfDischargeName,
        CASE WHEN h.EtaDate <> TIMESTAMP '1900-01-01 00:00:00' THEN h.EtaDate END AS EtaDate,
        CASE WHEN h.EtdDate <> TIMESTAMP '1900-01-01 00:00:00' THEN h.EtdDate END AS EtdDate,
        CAST(coalesce(h.Pcs, 0) AS DECIMAL(13,2)) AS Pcs,
        CAST(coalesce(h.InvoiceAndVatLocalAmt, 0) AS DECIMAL(13,2)) AS InvoiceAndVatLocalAmt,
        CAST(coalesce(h.TotalExmAmt, 0) AS DECIMAL(13,2)) AS TotalExmAmt,
        CAST(coalesce(h.TotalLocalVatAmt, 0) AS DECIMAL(13,2)) AS TotalLocalVatAmt,
        CAST(coalesce(h.TotalStdAmt, 0) AS DECIMAL(13,2)) AS TotalStdAmt,
        CAST(coalesce(h.TotalZeroAmt, 0) AS DECIMAL(13,2)) AS TotalZeroAmt,
        CASE WHEN rtrim(h.ShipperCode, ' ') <> '' THEN h.ShipperCode END AS ShipperCode,
        CASE WHEN rtrim(h.VesselName, ' ') <> '' THEN h.VesselName END AS VesselName
    FROM ivcr1 h
    WHERE TRUE
)
, kept0 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY RefNo ORDER BY TrxNo DESC) AS rn FROM batch
    ) WHERE rn = 1
)
SELECT * FROM kept0
