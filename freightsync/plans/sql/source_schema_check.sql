-- Declared type of every source column against the type found in the tables.
WITH expected(table_name, column_name, expected_type) AS (VALUES
    ('jmjm1', 'JobNo', 'string'),
    ('jmjm1', 'JobType', 'string'),
    ('jmjm1', 'ShipmentType', 'string'),
    ('jmjm1', 'StatusCode', 'string'),
    ('jmjm1', 'JobDate', 'timestamp_ntz'),
    ('jmjm1', 'CreateDateTime', 'timestamp_ntz'),
    ('jpnl1', 'JobNo', 'string'),
    ('jpnl1', 'TotalSalesAmt', 'decimal(18,5)'),
    ('jpnl1', 'TotalCostAmt', 'decimal(18,5)'),
    ('jpnl1', 'TotalPSalesAmt', 'decimal(18,5)'),
    ('jpnl1', 'TotalPCostAmt', 'decimal(18,5)'),
    ('jpnl1', 'TotalCBM', 'decimal(18,5)'),
    ('jpnl1', 'TotalProfitAmt', 'decimal(18,5)'),
    ('jpnl1', 'TotalProfitPercent', 'decimal(18,5)'),
    ('jpnl1', 'TotalProfitPerCBM', 'decimal(18,5)'),
    ('jmjm2', 'JobNo', 'string'),
    ('jmjm2', 'LineItemNo', 'int'),
    ('jmjm2', 'ItemCode', 'string'),
    ('jmjm2', 'Description', 'string'),
    ('jmjm2', 'CustomerName', 'string'),
    ('jmjm2', 'CostAccCode', 'string'),
    ('jmjm2', 'CostAmt', 'decimal(18,5)'),
    ('jmjm2', 'CostCurrCode', 'string'),
    ('jmjm2', 'CostVatCode', 'string'),
    ('aeaw1', 'TrxNo', 'bigint'),
    ('aeaw1', 'JobNo', 'string'),
    ('aeaw1', 'AwbNo', 'string'),
    ('aeaw1', 'MAwbNo', 'string'),
    ('aeaw1', 'AgentCode', 'string'),
    ('aeaw1', 'AirportDestName', 'string'),
    ('aeaw1', 'DestName', 'string'),
    ('aeaw1', 'BookingNo', 'string'),
    ('aeaw1', 'ConsigneeName', 'string'),
    ('aeaw1', 'CustomerName', 'string'),
    ('aeaw1', 'DeliveryAgentName', 'string'),
    ('aeaw1', 'DeliveryType', 'string'),
    ('aeaw1', 'ShipmentType', 'string'),
    ('aeaw1', 'ShipMode', 'string'),
    ('aeaw1', 'ShipperName', 'string'),
    ('aeaw1', 'DimType', 'string'),
    ('aeaw1', 'ArrivalDateTime', 'timestamp_ntz'),
    ('aeaw1', 'Dimension', 'decimal(18,5)'),
    ('aeaw1', 'Pcs', 'decimal(18,5)'),
    ('aecs1', 'AwbNo', 'string'),
    ('aecs1', 'AwbCode', 'string'),
    ('aecs1', 'AwbType', 'string'),
    ('aecs1', 'ConfirmOnBord', 'string'),
    ('aecs1', 'FlightNo', 'string'),
    ('aecs1', 'VoucherNo', 'string'),
    ('aecs1', 'CSFlightDate', 'timestamp_ntz'),
    ('aecs1', 'CSChargeWeight', 'decimal(18,5)'),
    ('aecs1', 'KNetAmt', 'decimal(18,5)'),
    ('aecs1', 'LAgentSellAmt', 'decimal(18,5)'),
    ('aecs1', 'MDiffForVat', 'decimal(18,5)'),
    ('aecs1', 'NAdjCost', 'decimal(18,5)'),
    ('aecs1', 'OAdjSell', 'decimal(18,5)'),
    ('aeaw2', 'AwbNo', 'string'),
    ('aeaw2', 'LineItemNo', 'int'),
    ('aeaw2', 'GrossWeight', 'decimal(18,5)'),
    ('aeaw2', 'Dimension', 'decimal(18,5)'),
    ('aeaw2', 'Height', 'decimal(18,5)'),
    ('aeaw2', 'Length', 'decimal(18,5)'),
    ('aeaw2', 'Width', 'decimal(18,5)'),
    ('aeaw2', 'Pcs', 'decimal(18,5)'),
    ('sebl1', 'TrxNo', 'bigint'),
    ('sebl1', 'JobNo', 'string'),
    ('sebl1', 'BookingNo', 'string'),
    ('sebl1', 'BlNo', 'string'),
    ('sebl1', 'BlIssuePlace', 'string'),
    ('sebl1', 'OBLNo', 'string'),
    ('sebl1', 'OriginalBlNo', 'string'),
    ('sebl1', 'BookingContainer', 'string'),
    ('sebl1', 'CommodityDescription', 'string'),
    ('sebl1', 'ConsigneeName', 'string'),
    ('sebl1', 'CustomerName', 'string'),
    ('sebl1', 'DeliveryAgentName', 'string'),
    ('sebl1', 'DestCargoType', 'string'),
    ('sebl1', 'OriginName', 'string'),
    ('sebl1', 'PortOfLoadingName', 'string'),
    ('sebl1', 'DestName', 'string'),
    ('sebl1', 'PortOfDischargeName', 'string'),
    ('sebl1', 'PlaceOfDelivery', 'string'),
    ('sebl1', 'PlaceOfReceipt', 'string'),
    ('sebl1', 'MotherVesselName', 'string'),
    ('sebl1', 'VesselName', 'string'),
    ('sebl1', 'ShipmentType', 'string'),
    ('sebl1', 'ShipMode', 'string'),
    ('sebl1', 'ShipperName', 'string'),
    ('sebl1', 'VoyageNo', 'string'),
    ('sebl1', 'YardName', 'string'),
    ('sebl1', 'BlIssueDate', 'timestamp_ntz'),
    ('sebl1', 'EtdDate', 'timestamp_ntz'),
    ('sebk1', 'BookingNo', 'string'),
    ('sebk1', 'BookingCustomerName', 'string'),
    ('sebk1', 'BookingSeqNo', 'string'),
    ('sebk1', 'DeliveryType', 'string'),
    ('sebk1', 'BookingDateTime', 'timestamp_ntz'),
    ('sebk1', 'EtaDate', 'timestamp_ntz'),
    ('sebl2', 'BlNo', 'string'),
    ('sebl2', 'LineItemNo', 'int'),
    ('sebl2', 'ContainerNo', 'string'),
    ('sebl2', 'SealNo', 'string'),
    ('sebl2', 'ContainerType', 'string'),
    ('sebl2', 'GrossWeight', 'decimal(18,5)'),
    ('sebl2', 'Pcs', 'decimal(18,5)'),
    ('sacb1', 'TrxNo', 'bigint'),
    ('sacb1', 'BookingNo', 'string'),
    ('sacb1', 'CustomsPrivilege', 'string'),
    ('sacb1', 'PaperlessTerminal', 'string'),
    ('sacb1', 'ApproveBy', 'string'),
    ('sacb1', 'ApproveDateTime', 'timestamp_ntz'),
    ('ivcr1', 'TrxNo', 'bigint'),
    ('ivcr1', 'RefNo', 'string'),
    ('ivcr1', 'JobNo', 'string'),
    ('ivcr1', 'InvoiceNo', 'string'),
    ('ivcr1', 'ApplyToInvoice', 'string'),
    ('ivcr1', 'AccCode', 'string'),
    ('ivcr1', 'BankCode', 'string'),
    ('ivcr1', 'AwbOrBlNo', 'string'),
    ('ivcr1', 'BillingPartyCode', 'string'),
    ('ivcr1', 'CustomerName', 'string'),
    ('ivcr1', 'OriginName', 'string'),
    ('ivcr1', 'PortOfLoadingName', 'string'),
    ('ivcr1', 'DestName', 'string'),
    ('ivcr1', 'PortOfDischargeName', 'string'),
    ('ivcr1', 'ShipperCode', 'string'),
    ('ivcr1', 'VesselName', 'string'),
    ('ivcr1', 'EtaDate', 'timestamp_ntz'),
    ('ivcr1', 'EtdDate', 'timestamp_ntz'),
    ('ivcr1', 'Pcs', 'decimal(18,5)'),
    ('ivcr1', 'InvoiceAndVatLocalAmt', 'decimal(18,5)'),
    ('ivcr1', 'TotalExmAmt', 'decimal(18,5)'),
    ('ivcr1', 'TotalLocalVatAmt', 'decimal(18,5)'),
    ('ivcr1', 'TotalStdAmt', 'decimal(18,5)'),
    ('ivcr1', 'TotalZeroAmt', 'decimal(18,5)'),
    ('ivcr2', 'TrxNo', 'bigint'),
    ('ivcr2', 'LineItemNo', 'int'),
    ('ivcr2', 'ItemCode', 'string'),
    ('ivcr2', 'Description', 'string'),
    ('ivcr2', 'BillTypeFlag', 'string'),
    ('ivcr2', 'VatCode', 'string'),
    ('ivcr2', 'LocalAmt', 'decimal(18,5)'),
    ('ivcr2', 'Qty', 'decimal(18,5)')
), found AS (
    SELECT table_name, column_name,
           CASE data_type
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'INTEGER' THEN 'int'
               WHEN 'BIGINT' THEN 'bigint'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               ELSE lower(replace(data_type, ' ', ''))
           END AS found_type
    FROM information_schema.columns
)
SELECT e.table_name, e.column_name, e.expected_type, f.found_type,
       coalesce(f.found_type = e.expected_type, false) AS ok
FROM expected e
LEFT JOIN found f ON f.table_name = e.table_name AND lower(f.column_name) = lower(e.column_name)
