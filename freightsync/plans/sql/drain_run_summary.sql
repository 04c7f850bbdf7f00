-- Runs, appended rows and final mark of each header load drained from empty with 10-row batches.
SELECT 'JobMaster_SealCostAmt_Table' AS target, CAST(max(run) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(max(id) AS BIGINT) AS last_mark
FROM (
    WITH RECURSIVE jobs AS (
        SELECT *, row_number() OVER (ORDER BY JobNo) AS p FROM jmjm1
    ), joined AS (
        SELECT
        h.JobNo AS JobNo,
                coalesce(h.JobType, '') AS JobType,
                coalesce(h.JobDate, TIMESTAMP '1900-01-01 00:00:00') AS JobDate,
                coalesce(h.ShipmentType, '') AS ShipmentType,
                CAST(coalesce(e.TotalSalesAmt, 0) AS DECIMAL(13,2)) AS TotalSalesAmt,
                CAST(coalesce(e.TotalCostAmt, 0) AS DECIMAL(13,2)) AS TotalCostAmt,
                CAST(coalesce(e.TotalPSalesAmt, 0) AS DECIMAL(13,2)) AS TotalPSalesAmt,
                CAST(coalesce(e.TotalPCostAmt, 0) AS DECIMAL(13,2)) AS TotalPCostAmt,
                CAST(coalesce(e.TotalCBM, 0) AS DECIMAL(13,2)) AS TotalCBM,
                CAST(coalesce(e.TotalProfitAmt, 0) AS DECIMAL(13,2)) AS TotalProfitAmt,
                CAST(coalesce(e.TotalProfitPercent, 0) AS DECIMAL(13,2)) AS TotalProfitPercent,
                CAST(coalesce(e.TotalProfitPerCBM, 0) AS DECIMAL(13,2)) AS TotalProfitPerCBM,
                h.CreateDateTime AS CreateDateTime,
            h.p AS p
        FROM jobs h
        LEFT JOIN jpnl1 e ON rtrim(h.JobNo, ' ') = rtrim(e.JobNo, ' ')
        WHERE rtrim(h.StatusCode, ' ') <> 'DEL'
    ), runs(run, m) AS (
        SELECT 1, 0
        UNION ALL
        SELECT run + 1, m + least(10, (SELECT count(*) FROM joined WHERE p > runs.m + 17))
        FROM runs WHERE EXISTS (SELECT 1 FROM joined WHERE p > runs.m + 17)
    ), ranked AS (
        SELECT j.*, r.run, r.m, row_number() OVER (PARTITION BY r.run ORDER BY JobNo, TotalSalesAmt NULLS FIRST, TotalCostAmt NULLS FIRST, TotalPSalesAmt NULLS FIRST, TotalPCostAmt NULLS FIRST, TotalCBM NULLS FIRST, TotalProfitAmt NULLS FIRST, TotalProfitPercent NULLS FIRST, TotalProfitPerCBM NULLS FIRST) AS rk
        FROM runs r JOIN joined j ON j.p > r.m + 17
    )
    SELECT JobNo, JobType, JobDate, ShipmentType, TotalSalesAmt, TotalCostAmt, TotalPSalesAmt, TotalPCostAmt, TotalCBM, TotalProfitAmt, TotalProfitPercent, TotalProfitPerCBM, CreateDateTime, CAST(m + rk AS BIGINT) AS id, CAST(run AS INTEGER) AS run
    FROM ranked WHERE rk <= 10
) q
UNION ALL
SELECT 'AirExportAWB_Aecs_Table' AS target, CAST(max(run) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(max(TrxNo) AS BIGINT) AS last_mark
FROM (
    WITH RECURSIVE joined AS (
        SELECT *, row_number() OVER (ORDER BY TrxNo, AwbCode NULLS FIRST, AwbType NULLS FIRST, ConfirmOnBord NULLS FIRST, FlightNo NULLS FIRST, CSFlightDate NULLS FIRST, CSChargeWeight NULLS FIRST, KNetAmt NULLS FIRST, LAgentSellAmt NULLS FIRST, MDiffForVat NULLS FIRST, NAdjCost NULLS FIRST, OAdjSell NULLS FIRST, VoucherNo NULLS FIRST) AS g FROM (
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
        )
    ), runs(run, first_g) AS (
        SELECT 1, (SELECT min(g) FROM joined)
        UNION ALL
        SELECT run + 1, (
            SELECT min(j.g) FROM joined j
            WHERE j.TrxNo > (SELECT k.TrxNo FROM joined k WHERE k.g = least(runs.first_g + 9, (SELECT max(g) FROM joined)))
        )
        FROM runs WHERE runs.first_g IS NOT NULL
    ), batch AS (
        SELECT j.*, r.run FROM joined j JOIN runs r ON j.g BETWEEN r.first_g AND r.first_g + 9
    ), kept0 AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY run, JobNo ORDER BY TrxNo DESC, AwbCode DESC NULLS LAST, AwbType DESC NULLS LAST, ConfirmOnBord DESC NULLS LAST, FlightNo DESC NULLS LAST, CSFlightDate DESC NULLS LAST, CSChargeWeight DESC NULLS LAST, KNetAmt DESC NULLS LAST, LAgentSellAmt DESC NULLS LAST, MDiffForVat DESC NULLS LAST, NAdjCost DESC NULLS LAST, OAdjSell DESC NULLS LAST, VoucherNo DESC NULLS LAST) AS rn FROM batch
        ) WHERE rn = 1
    ), kept1 AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY run, AwbNo ORDER BY TrxNo DESC, AwbCode DESC NULLS LAST, AwbType DESC NULLS LAST, ConfirmOnBord DESC NULLS LAST, FlightNo DESC NULLS LAST, CSFlightDate DESC NULLS LAST, CSChargeWeight DESC NULLS LAST, KNetAmt DESC NULLS LAST, LAgentSellAmt DESC NULLS LAST, MDiffForVat DESC NULLS LAST, NAdjCost DESC NULLS LAST, OAdjSell DESC NULLS LAST, VoucherNo DESC NULLS LAST) AS rn FROM kept0
        ) WHERE rn = 1
    )
    SELECT TrxNo, JobNo, AwbNo, AwbCode, AwbType, MAwbNo, AgentCode, AirportDestName, DestName, ArrivalDateTime, BookingNo, ConsigneeName, CustomerName, DeliveryAgentName, DeliveryType, ShipmentType, ShipMode, ShipperName, Dimension, DimType, Pcs, ConfirmOnBord, FlightNo, CSFlightDate, CSChargeWeight, KNetAmt, LAgentSellAmt, MDiffForVat, NAdjCost, OAdjSell, VoucherNo, CAST(run AS INTEGER) AS run FROM kept1
) q
UNION ALL
SELECT 'SeaExportBL_SeaExportBooking_Table' AS target, CAST(max(run) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(max(TrxNo) AS BIGINT) AS last_mark
FROM (
    WITH RECURSIVE joined AS (
        SELECT *, row_number() OVER (ORDER BY TrxNo, BookingDateTime NULLS FIRST, BookingCustomerName NULLS FIRST, BookingSeqNo NULLS FIRST, DeliveryType NULLS FIRST, EtaDate NULLS FIRST) AS g FROM (
            SELECT
        h.TrxNo AS TrxNo,
                h.JobNo AS JobNo,
                CASE WHEN rtrim(h.BookingNo, ' ') <> '' THEN h.BookingNo END AS BookingNo,
                CASE WHEN rtrim(h.BlNo, ' ') <> '' THEN h.BlNo END AS BlNo,
                CASE WHEN rtrim(h.BlIssuePlace, ' ') <> '' THEN h.BlIssuePlace END AS BlIssuePlace,
                CASE WHEN h.BlIssueDate <> TIMESTAMP '1900-01-01 00:00:00' THEN h.BlIssueDate END AS BlIssueDate,
                CASE WHEN rtrim(h.OBLNo, ' ') <> '' THEN h.OBLNo END AS OBLNo,
                CASE WHEN rtrim(h.OriginalBlNo, ' ') <> '' THEN h.OriginalBlNo END AS OriginalBlNo,
                CASE WHEN rtrim(h.BookingContainer, ' ') <> '' THEN h.BookingContainer END AS BookingContainer,
                CASE WHEN e.BookingDateTime <> TIMESTAMP '1900-01-01 00:00:00' THEN e.BookingDateTime END AS BookingDateTime,
                CASE WHEN rtrim(e.BookingCustomerName, ' ') <> '' THEN e.BookingCustomerName END AS BookingCustomerName,
                CASE WHEN rtrim(e.BookingSeqNo, ' ') <> '' THEN e.BookingSeqNo END AS BookingSeqNo,
                CASE WHEN rtrim(h.CommodityDescription, ' ') <> '' THEN h.CommodityDescription END AS CommodityDescription,
                CASE WHEN rtrim(h.ConsigneeName, ' ') <> '' THEN h.ConsigneeName END AS ConsigneeName,
                CASE WHEN rtrim(h.CustomerName, ' ') <> '' THEN h.CustomerName END AS CustomerName,
                CASE WHEN rtrim(h.DeliveryAgentName, ' ') <> '' THEN h.DeliveryAgentName END AS DeliveryAgentName,
                CASE WHEN rtrim(e.DeliveryType, ' ') <> '' THEN e.DeliveryType END AS DeliveryType,
                CASE WHEN rtrim(h.DestCargoType, ' ') <> '' THEN h.DestCargoType END AS DestCargoType,
                CASE WHEN rtrim(h.OriginName, ' ') <> '' THEN h.OriginName END AS OriginName,
                CASE WHEN rtrim(h.PortOfLoadingName, ' ') <> '' THEN h.PortOfLoadingName END AS PortOfLoadingName,
                CASE WHEN rtrim(h.DestName, ' ') <> '' THEN h.DestName END AS DestName,
                CASE WHEN rtrim(h.PortOfDischargeName, ' ') <> '' THEN h.PortOfDischargeName END AS PortOfDischargeName,
                CASE WHEN rtrim(h.PlaceOfDelivery, ' ') <> '' THEN h.PlaceOfDelivery END AS PlaceOfDelivery,
                CASE WHEN e.EtaDate <> TIMESTAMP '1900-01-01 00:00:00' THEN e.EtaDate END AS EtaDate,
                CASE WHEN h.EtdDate <> TIMESTAMP '1900-01-01 00:00:00' THEN h.EtdDate END AS EtdDate,
                CASE WHEN rtrim(h.PlaceOfReceipt, ' ') <> '' THEN h.PlaceOfReceipt END AS PlaceOfReceipt,
                CASE WHEN rtrim(h.MotherVesselName, ' ') <> '' THEN h.MotherVesselName END AS MotherVesselName,
                CASE WHEN rtrim(h.VesselName, ' ') <> '' THEN h.VesselName END AS VesselName,
                CASE WHEN rtrim(h.ShipmentType, ' ') <> '' THEN h.ShipmentType END AS ShipmentType,
                CASE WHEN rtrim(h.ShipMode, ' ') <> '' THEN h.ShipMode END AS ShipMode,
                CASE WHEN rtrim(h.ShipperName, ' ') <> '' THEN h.ShipperName END AS ShipperName,
                CASE WHEN rtrim(h.VoyageNo, ' ') <> '' THEN h.VoyageNo END AS VoyageNo,
                CASE WHEN rtrim(h.YardName, ' ') <> '' THEN h.YardName END AS YardName
            FROM sebl1 h
            LEFT JOIN sebk1 e ON rtrim(h.BookingNo, ' ') = rtrim(e.BookingNo, ' ')
        )
    ), runs(run, first_g) AS (
        SELECT 1, (SELECT min(g) FROM joined)
        UNION ALL
        SELECT run + 1, (
            SELECT min(j.g) FROM joined j
            WHERE j.TrxNo > (SELECT k.TrxNo FROM joined k WHERE k.g = least(runs.first_g + 9, (SELECT max(g) FROM joined)))
        )
        FROM runs WHERE runs.first_g IS NOT NULL
    ), batch AS (
        SELECT j.*, r.run FROM joined j JOIN runs r ON j.g BETWEEN r.first_g AND r.first_g + 9
    ), kept0 AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY run, JobNo ORDER BY TrxNo DESC, BookingDateTime DESC NULLS LAST, BookingCustomerName DESC NULLS LAST, BookingSeqNo DESC NULLS LAST, DeliveryType DESC NULLS LAST, EtaDate DESC NULLS LAST) AS rn FROM batch
        ) WHERE rn = 1
    ), kept1 AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY run, BlNo ORDER BY TrxNo DESC, BookingDateTime DESC NULLS LAST, BookingCustomerName DESC NULLS LAST, BookingSeqNo DESC NULLS LAST, DeliveryType DESC NULLS LAST, EtaDate DESC NULLS LAST) AS rn FROM kept0
        ) WHERE rn = 1
    )
    SELECT TrxNo, JobNo, BookingNo, BlNo, BlIssuePlace, BlIssueDate, OBLNo, OriginalBlNo, BookingContainer, BookingDateTime, BookingCustomerName, BookingSeqNo, CommodityDescription, ConsigneeName, CustomerName, DeliveryAgentName, DeliveryType, DestCargoType, OriginName, PortOfLoadingName, DestName, PortOfDischargeName, PlaceOfDelivery, EtaDate, EtdDate, PlaceOfReceipt, MotherVesselName, VesselName, ShipmentType, ShipMode, ShipperName, VoyageNo, YardName, CAST(run AS INTEGER) AS run FROM kept1
) q
UNION ALL
SELECT 'CustomPrivilege_AE_SE_Table' AS target, CAST(max(run) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(max(TrxNo) AS BIGINT) AS last_mark
FROM (
    WITH numbered AS (
        SELECT
            h.TrxNo AS TrxNo,
            h.BookingNo AS BookingNo,
            CASE WHEN rtrim(h.CustomsPrivilege, ' ') <> '' THEN h.CustomsPrivilege END AS CustomsPrivilege,
            CASE WHEN rtrim(h.PaperlessTerminal, ' ') <> '' THEN h.PaperlessTerminal END AS PaperlessTerminal,
            CASE WHEN rtrim(h.ApproveBy, ' ') <> '' THEN h.ApproveBy END AS ApproveBy,
            CASE WHEN h.ApproveDateTime <> TIMESTAMP '1900-01-01 00:00:00' THEN h.ApproveDateTime END AS ApproveDateTime,
            CAST((row_number() OVER (ORDER BY h.TrxNo) - 1) // 10 + 1 AS INTEGER) AS run
        FROM sacb1 h
        WHERE h.BookingNo IS NOT NULL
    )
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, BookingNo ORDER BY TrxNo DESC) AS rn FROM numbered
    ) WHERE rn = 1
) q
UNION ALL
SELECT 'CreditInvoice_Table' AS target, CAST(max(run) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(max(TrxNo) AS BIGINT) AS last_mark
FROM (
    WITH numbered AS (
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
            CASE WHEN rtrim(h.VesselName, ' ') <> '' THEN h.VesselName END AS VesselName,
            CAST((row_number() OVER (ORDER BY h.TrxNo) - 1) // 10 + 1 AS INTEGER) AS run
        FROM ivcr1 h
        WHERE TRUE
    )
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run, RefNo ORDER BY TrxNo DESC) AS rn FROM numbered
    ) WHERE rn = 1
) q
