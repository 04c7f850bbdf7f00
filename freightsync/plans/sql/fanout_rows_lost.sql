-- Headers of the air and sea export drains whose enrichment rows were cut by a run boundary.
SELECT * FROM (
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
    )
    SELECT 'aecs1' AS join_name, b.TrxNo, h.AwbNo AS key_value, CAST(b.run AS INTEGER) AS run,
           CAST(m.matches AS BIGINT) AS matches, CAST(b.loaded AS BIGINT) AS loaded_rows,
           CAST(m.matches - b.loaded AS BIGINT) AS lost_rows
    FROM (SELECT TrxNo, run, count(*) AS loaded FROM batch GROUP BY TrxNo, run) b
    JOIN (SELECT TrxNo, count(*) AS matches FROM joined GROUP BY TrxNo) m ON b.TrxNo = m.TrxNo
    JOIN aeaw1 h ON h.TrxNo = b.TrxNo
    WHERE b.loaded < m.matches
)
UNION ALL
SELECT * FROM (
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
    )
    SELECT 'sebk1' AS join_name, b.TrxNo, h.BookingNo AS key_value, CAST(b.run AS INTEGER) AS run,
           CAST(m.matches AS BIGINT) AS matches, CAST(b.loaded AS BIGINT) AS loaded_rows,
           CAST(m.matches - b.loaded AS BIGINT) AS lost_rows
    FROM (SELECT TrxNo, run, count(*) AS loaded FROM batch GROUP BY TrxNo, run) b
    JOIN (SELECT TrxNo, count(*) AS matches FROM joined GROUP BY TrxNo) m ON b.TrxNo = m.TrxNo
    JOIN sebl1 h ON h.TrxNo = b.TrxNo
    WHERE b.loaded < m.matches
)
