-- NULLs, blank text and zero dates per text or date-time column of every source.
SELECT 'jmjm1' AS table_name, 'JobNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm1
UNION ALL
SELECT 'jmjm1' AS table_name, 'JobType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm1
UNION ALL
SELECT 'jmjm1' AS table_name, 'ShipmentType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipmentType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipmentType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm1
UNION ALL
SELECT 'jmjm1' AS table_name, 'StatusCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE StatusCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(StatusCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm1
UNION ALL
SELECT 'jmjm1', 'JobDate', count(*), count(*) FILTER (WHERE JobDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE JobDate = TIMESTAMP '1900-01-01 00:00:00') FROM jmjm1
UNION ALL
SELECT 'jmjm1', 'CreateDateTime', count(*), count(*) FILTER (WHERE CreateDateTime IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE CreateDateTime = TIMESTAMP '1900-01-01 00:00:00') FROM jmjm1
UNION ALL
SELECT 'jpnl1' AS table_name, 'JobNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jpnl1
UNION ALL
SELECT 'jmjm2' AS table_name, 'JobNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'jmjm2' AS table_name, 'ItemCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ItemCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ItemCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'jmjm2' AS table_name, 'Description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Description IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(Description, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'jmjm2' AS table_name, 'CustomerName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CustomerName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CustomerName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'jmjm2' AS table_name, 'CostAccCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CostAccCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CostAccCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'jmjm2' AS table_name, 'CostCurrCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CostCurrCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CostCurrCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'jmjm2' AS table_name, 'CostVatCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CostVatCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CostVatCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM jmjm2
UNION ALL
SELECT 'aeaw1' AS table_name, 'JobNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'AwbNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AwbNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AwbNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'MAwbNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MAwbNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(MAwbNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'AgentCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AgentCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AgentCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'AirportDestName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AirportDestName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AirportDestName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'DestName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DestName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DestName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'BookingNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'ConsigneeName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ConsigneeName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ConsigneeName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'CustomerName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CustomerName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CustomerName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'DeliveryAgentName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DeliveryAgentName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DeliveryAgentName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'DeliveryType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DeliveryType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DeliveryType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'ShipmentType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipmentType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipmentType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'ShipMode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipMode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipMode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'ShipperName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipperName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipperName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1' AS table_name, 'DimType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DimType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DimType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw1
UNION ALL
SELECT 'aeaw1', 'ArrivalDateTime', count(*), count(*) FILTER (WHERE ArrivalDateTime IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE ArrivalDateTime = TIMESTAMP '1900-01-01 00:00:00') FROM aeaw1
UNION ALL
SELECT 'aecs1' AS table_name, 'AwbNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AwbNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AwbNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aecs1
UNION ALL
SELECT 'aecs1' AS table_name, 'AwbCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AwbCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AwbCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aecs1
UNION ALL
SELECT 'aecs1' AS table_name, 'AwbType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AwbType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AwbType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aecs1
UNION ALL
SELECT 'aecs1' AS table_name, 'ConfirmOnBord' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ConfirmOnBord IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ConfirmOnBord, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aecs1
UNION ALL
SELECT 'aecs1' AS table_name, 'FlightNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE FlightNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(FlightNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aecs1
UNION ALL
SELECT 'aecs1' AS table_name, 'VoucherNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VoucherNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(VoucherNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aecs1
UNION ALL
SELECT 'aecs1', 'CSFlightDate', count(*), count(*) FILTER (WHERE CSFlightDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE CSFlightDate = TIMESTAMP '1900-01-01 00:00:00') FROM aecs1
UNION ALL
SELECT 'aeaw2' AS table_name, 'AwbNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AwbNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AwbNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM aeaw2
UNION ALL
SELECT 'sebl1' AS table_name, 'JobNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'BookingNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'BlNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BlNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BlNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'BlIssuePlace' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BlIssuePlace IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BlIssuePlace, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'OBLNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OBLNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(OBLNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'OriginalBlNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OriginalBlNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(OriginalBlNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'BookingContainer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingContainer IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingContainer, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'CommodityDescription' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CommodityDescription IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CommodityDescription, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'ConsigneeName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ConsigneeName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ConsigneeName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'CustomerName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CustomerName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CustomerName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'DeliveryAgentName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DeliveryAgentName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DeliveryAgentName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'DestCargoType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DestCargoType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DestCargoType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'OriginName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OriginName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(OriginName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'PortOfLoadingName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PortOfLoadingName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PortOfLoadingName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'DestName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DestName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DestName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'PortOfDischargeName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PortOfDischargeName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PortOfDischargeName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'PlaceOfDelivery' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PlaceOfDelivery IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PlaceOfDelivery, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'PlaceOfReceipt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PlaceOfReceipt IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PlaceOfReceipt, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'MotherVesselName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE MotherVesselName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(MotherVesselName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'VesselName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VesselName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(VesselName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'ShipmentType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipmentType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipmentType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'ShipMode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipMode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipMode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'ShipperName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipperName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipperName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'VoyageNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VoyageNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(VoyageNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1' AS table_name, 'YardName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE YardName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(YardName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl1
UNION ALL
SELECT 'sebl1', 'BlIssueDate', count(*), count(*) FILTER (WHERE BlIssueDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE BlIssueDate = TIMESTAMP '1900-01-01 00:00:00') FROM sebl1
UNION ALL
SELECT 'sebl1', 'EtdDate', count(*), count(*) FILTER (WHERE EtdDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE EtdDate = TIMESTAMP '1900-01-01 00:00:00') FROM sebl1
UNION ALL
SELECT 'sebk1' AS table_name, 'BookingNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebk1
UNION ALL
SELECT 'sebk1' AS table_name, 'BookingCustomerName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingCustomerName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingCustomerName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebk1
UNION ALL
SELECT 'sebk1' AS table_name, 'BookingSeqNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingSeqNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingSeqNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebk1
UNION ALL
SELECT 'sebk1' AS table_name, 'DeliveryType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DeliveryType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DeliveryType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebk1
UNION ALL
SELECT 'sebk1', 'BookingDateTime', count(*), count(*) FILTER (WHERE BookingDateTime IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE BookingDateTime = TIMESTAMP '1900-01-01 00:00:00') FROM sebk1
UNION ALL
SELECT 'sebk1', 'EtaDate', count(*), count(*) FILTER (WHERE EtaDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE EtaDate = TIMESTAMP '1900-01-01 00:00:00') FROM sebk1
UNION ALL
SELECT 'sebl2' AS table_name, 'BlNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BlNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BlNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl2
UNION ALL
SELECT 'sebl2' AS table_name, 'ContainerNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ContainerNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ContainerNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl2
UNION ALL
SELECT 'sebl2' AS table_name, 'SealNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE SealNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(SealNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl2
UNION ALL
SELECT 'sebl2' AS table_name, 'ContainerType' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ContainerType IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ContainerType, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sebl2
UNION ALL
SELECT 'sacb1' AS table_name, 'BookingNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BookingNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BookingNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sacb1
UNION ALL
SELECT 'sacb1' AS table_name, 'CustomsPrivilege' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CustomsPrivilege IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CustomsPrivilege, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sacb1
UNION ALL
SELECT 'sacb1' AS table_name, 'PaperlessTerminal' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PaperlessTerminal IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PaperlessTerminal, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sacb1
UNION ALL
SELECT 'sacb1' AS table_name, 'ApproveBy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ApproveBy IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ApproveBy, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM sacb1
UNION ALL
SELECT 'sacb1', 'ApproveDateTime', count(*), count(*) FILTER (WHERE ApproveDateTime IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE ApproveDateTime = TIMESTAMP '1900-01-01 00:00:00') FROM sacb1
UNION ALL
SELECT 'ivcr1' AS table_name, 'RefNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE RefNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(RefNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'JobNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE JobNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(JobNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'InvoiceNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE InvoiceNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(InvoiceNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'ApplyToInvoice' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ApplyToInvoice IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ApplyToInvoice, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'AccCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AccCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AccCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'BankCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BankCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BankCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'AwbOrBlNo' AS column_name, count(*) AS rows, count(*) FILTER (WHERE AwbOrBlNo IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(AwbOrBlNo, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'BillingPartyCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BillingPartyCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BillingPartyCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'CustomerName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE CustomerName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(CustomerName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'OriginName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE OriginName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(OriginName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'PortOfLoadingName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PortOfLoadingName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PortOfLoadingName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'DestName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DestName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(DestName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'PortOfDischargeName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PortOfDischargeName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(PortOfDischargeName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'ShipperCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ShipperCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ShipperCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1' AS table_name, 'VesselName' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VesselName IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(VesselName, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr1
UNION ALL
SELECT 'ivcr1', 'EtaDate', count(*), count(*) FILTER (WHERE EtaDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE EtaDate = TIMESTAMP '1900-01-01 00:00:00') FROM ivcr1
UNION ALL
SELECT 'ivcr1', 'EtdDate', count(*), count(*) FILTER (WHERE EtdDate IS NULL), CAST(0 AS BIGINT), count(*) FILTER (WHERE EtdDate = TIMESTAMP '1900-01-01 00:00:00') FROM ivcr1
UNION ALL
SELECT 'ivcr2' AS table_name, 'ItemCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ItemCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(ItemCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr2
UNION ALL
SELECT 'ivcr2' AS table_name, 'Description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Description IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(Description, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr2
UNION ALL
SELECT 'ivcr2' AS table_name, 'BillTypeFlag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE BillTypeFlag IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(BillTypeFlag, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr2
UNION ALL
SELECT 'ivcr2' AS table_name, 'VatCode' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VatCode IS NULL) AS nulls, count(*) FILTER (WHERE rtrim(VatCode, ' ') = '') AS blanks, CAST(0 AS BIGINT) AS zero_dates FROM ivcr2
