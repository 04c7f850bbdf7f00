-- Whole sea export bl backlog as one batch, then dedup.
WITH batch AS (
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
    WHERE TRUE
)
, kept0 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY JobNo ORDER BY TrxNo DESC, BookingDateTime DESC NULLS LAST, BookingCustomerName DESC NULLS LAST, BookingSeqNo DESC NULLS LAST, DeliveryType DESC NULLS LAST, EtaDate DESC NULLS LAST) AS rn FROM batch
    ) WHERE rn = 1
)
, kept1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BlNo ORDER BY TrxNo DESC, BookingDateTime DESC NULLS LAST, BookingCustomerName DESC NULLS LAST, BookingSeqNo DESC NULLS LAST, DeliveryType DESC NULLS LAST, EtaDate DESC NULLS LAST) AS rn FROM kept0
    ) WHERE rn = 1
)
SELECT * FROM kept1
