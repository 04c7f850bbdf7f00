-- Whole air export awb backlog as one batch, then dedup.
WITH batch AS (
    SELECT
        h.TrxNo AS TrxNo,
        h.JobNo AS JobNo,
        h.AwbNo AS AwbNo,
        CASE WHEN rtrim(e.AwbCode, ' ') <> '' THEN e.AwbCode END AS AwbCode,
        CASE WHEN rtrim(e.AwbType, ' ') <> '' THEN e.AwbType END AS AwbType,
        CASE WHEN rtrim(h.MAwbNo, ' ') <> '' THEN h.MAwbNo END AS MAwbNo,
        CASE WHEN rtrim(h.AgentCode, ' ') <> '' THEN h.AgentCode END AS AgentCode,
        CASE WHEN rtrim(h.AirportDestName, ' ') <> '' THEN h.AirportDestName END AS AirportDestName,
        CASE WHEN rtrim(h.DestName, ' ') <> '' THEN h.DestName END AS DestName,
        CASE WHEN h.ArrivalDateTime <> TIMESTAMP '1900-01-01 00:00:00' THEN h.ArrivalDateTime END AS ArrivalDateTime,
        CASE WHEN rtrim(h.BookingNo, ' ') <> '' THEN h.BookingNo END AS BookingNo,
        CASE WHEN rtrim(h.ConsigneeName, ' ') <> '' THEN h.ConsigneeName END AS ConsigneeName,
        CASE WHEN rtrim(h.CustomerName, ' ') <> '' THEN h.CustomerName END AS CustomerName,
        CASE WHEN rtrim(h.DeliveryAgentName, ' ') <> '' THEN h.DeliveryAgentName END AS DeliveryAgentName,
        CASE WHEN rtrim(h.DeliveryType, ' ') <> '' THEN h.DeliveryType END AS DeliveryType,
        CASE WHEN rtrim(h.ShipmentType, ' ') <> '' THEN h.ShipmentType END AS ShipmentType,
        CASE WHEN rtrim(h.ShipMode, ' ') <> '' THEN h.ShipMode END AS ShipMode,
        CASE WHEN rtrim(h.ShipperName, ' ') <> '' THEN h.ShipperName END AS ShipperName,
        CAST(coalesce(h.Dimension, 0) AS DECIMAL(13,2)) AS Dimension,
        CASE WHEN rtrim(h.DimType, ' ') <> '' THEN h.DimType END AS DimType,
        CAST(coalesce(h.Pcs, 0) AS DECIMAL(13,2)) AS Pcs,
        CASE WHEN rtrim(e.ConfirmOnBord, ' ') <> '' THEN e.ConfirmOnBord END AS ConfirmOnBord,
        CASE WHEN rtrim(e.FlightNo, ' ') <> '' THEN e.FlightNo END AS FlightNo,
        CASE WHEN e.CSFlightDate <> TIMESTAMP '1900-01-01 00:00:00' THEN e.CSFlightDate END AS CSFlightDate,
        CAST(coalesce(e.CSChargeWeight, 0) AS DECIMAL(13,2)) AS CSChargeWeight,
        CAST(coalesce(e.KNetAmt, 0) AS DECIMAL(13,2)) AS KNetAmt,
        CAST(coalesce(e.LAgentSellAmt, 0) AS DECIMAL(13,2)) AS LAgentSellAmt,
        CAST(coalesce(e.MDiffForVat, 0) AS DECIMAL(13,2)) AS MDiffForVat,
        CAST(coalesce(e.NAdjCost, 0) AS DECIMAL(13,2)) AS NAdjCost,
        CAST(coalesce(e.OAdjSell, 0) AS DECIMAL(13,2)) AS OAdjSell,
        CASE WHEN rtrim(e.VoucherNo, ' ') <> '' THEN e.VoucherNo END AS VoucherNo
    FROM aeaw1 h
    LEFT JOIN aecs1 e ON rtrim(h.AwbNo, ' ') = rtrim(e.AwbNo, ' ')
    WHERE TRUE
)
, kept0 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY JobNo ORDER BY TrxNo DESC, AwbCode DESC NULLS LAST, AwbType DESC NULLS LAST, ConfirmOnBord DESC NULLS LAST, FlightNo DESC NULLS LAST, CSFlightDate DESC NULLS LAST, CSChargeWeight DESC NULLS LAST, KNetAmt DESC NULLS LAST, LAgentSellAmt DESC NULLS LAST, MDiffForVat DESC NULLS LAST, NAdjCost DESC NULLS LAST, OAdjSell DESC NULLS LAST, VoucherNo DESC NULLS LAST) AS rn FROM batch
    ) WHERE rn = 1
)
, kept1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY AwbNo ORDER BY TrxNo DESC, AwbCode DESC NULLS LAST, AwbType DESC NULLS LAST, ConfirmOnBord DESC NULLS LAST, FlightNo DESC NULLS LAST, CSFlightDate DESC NULLS LAST, CSChargeWeight DESC NULLS LAST, KNetAmt DESC NULLS LAST, LAgentSellAmt DESC NULLS LAST, MDiffForVat DESC NULLS LAST, NAdjCost DESC NULLS LAST, OAdjSell DESC NULLS LAST, VoucherNo DESC NULLS LAST) AS rn FROM kept0
    ) WHERE rn = 1
)
SELECT * FROM kept1
