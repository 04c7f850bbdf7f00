"""Declarative specs of the seventeen replica loads.

A spec says which source feeds which target, how rows are selected, which
enrichment table is left-joined, the ordered target columns with their cleaning
rule, the dedup keys and the detail load that follows the header.  Specs hold
no logic; `freightsync.plans.loads` turns them into DataFrame plans.

Column notation: ``name:rule``; a ``e.`` prefix takes the column from the
enrichment table.  Rules are those of `freightsync.functions.clean`:
copy (default), text, date, num, fill_text, fill_date.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Col:
    """One target column: its name, cleaning rule and side of the join."""

    name: str
    rule: str = "copy"
    enriched: bool = False

    @staticmethod
    def parse(text: str) -> "Col":
        name, _, rule = text.partition(":")
        enriched = name.startswith("e.")
        return Col(name[2:] if enriched else name, rule or "copy", enriched)


def cols(text: str) -> tuple[Col, ...]:
    return tuple(Col.parse(t.strip()) for t in text.split(",") if t.strip())


@dataclass(frozen=True)
class Enrichment:
    """Left join of an enrichment table on one text key."""

    table: str
    key: str


@dataclass(frozen=True)
class DetailSpec:
    """Line items loaded for the headers of the current batch."""

    name: str
    target: str
    source: str
    columns: tuple[Col, ...]
    key: str  # parent key column in the detail source
    header_key: str  # matching column of the cleaned header batch
    text_key: bool = True  # compare with trailing spaces ignored
    nonblank_key: bool = False  # lines with a blank key never load
    sorted_by_key: bool = False  # the target receives lines ordered by key


@dataclass(frozen=True)
class HeaderSpec:
    """A header load driven by an increasing cursor column (TrxNo)."""

    name: str
    target: str
    source: str
    columns: tuple[Col, ...]
    cursor: str = "TrxNo"
    enrichment: Enrichment | None = None
    not_null: tuple[str, ...] = ()
    dedup: tuple[str, ...] = ()
    batch_size: int | None = 10
    detail: DetailSpec | None = None

    @property
    def enriched_columns(self) -> tuple[Col, ...]:
        return tuple(c for c in self.columns if c.enriched)


@dataclass(frozen=True)
class JobMasterSpec:
    """The job master load: a row-offset cursor over jobs in key order."""

    name: str
    target: str
    source: str
    columns: tuple[Col, ...]
    key: str = "JobNo"
    status: str = "StatusCode"
    deleted_code: str = "DEL"
    skip: int = 17
    id_column: str = "id"
    enrichment: Enrichment | None = None
    batch_size: int | None = 10
    detail: DetailSpec | None = None

    @property
    def enriched_columns(self) -> tuple[Col, ...]:
        return tuple(c for c in self.columns if c.enriched)


JOB_COSTING = DetailSpec(
    name="job_costing",
    target="JobCosting_Table",
    source="jmjm2",
    columns=cols(
        "JobNo, LineItemNo, ItemCode, Description:text, CustomerName:text, CostAccCode:text,"
        " CostAmt:num, CostCurrCode:text, CostVatCode:text"
    ),
    key="JobNo",
    header_key="JobNo",
)

JOB_MASTER = JobMasterSpec(
    name="job_master",
    target="JobMaster_SealCostAmt_Table",
    source="jmjm1",
    columns=cols(
        "JobNo, JobType:fill_text, JobDate:fill_date, ShipmentType:fill_text,"
        " e.TotalSalesAmt:num, e.TotalCostAmt:num, e.TotalPSalesAmt:num, e.TotalPCostAmt:num,"
        " e.TotalCBM:num, e.TotalProfitAmt:num, e.TotalProfitPercent:num, e.TotalProfitPerCBM:num,"
        " CreateDateTime"
    ),
    enrichment=Enrichment("jpnl1", "JobNo"),
    detail=JOB_COSTING,
)

AIR_EXPORT_DIMENSION = DetailSpec(
    name="air_export_dimension",
    target="AirExportAWBDimension_Table",
    source="aeaw2",
    columns=cols("AwbNo, LineItemNo, GrossWeight:num, Dimension:num, Height:num, Length:num, Width:num, Pcs:num"),
    key="AwbNo",
    header_key="AwbNo",
)

AIR_EXPORT_AWB = HeaderSpec(
    name="air_export_awb",
    target="AirExportAWB_Aecs_Table",
    source="aeaw1",
    columns=cols(
        "TrxNo, JobNo, AwbNo, e.AwbCode:text, e.AwbType:text, MAwbNo:text, AgentCode:text,"
        " AirportDestName:text, DestName:text, ArrivalDateTime:date, BookingNo:text, ConsigneeName:text,"
        " CustomerName:text, DeliveryAgentName:text, DeliveryType:text, ShipmentType:text, ShipMode:text,"
        " ShipperName:text, Dimension:num, DimType:text, Pcs:num, e.ConfirmOnBord:text, e.FlightNo:text,"
        " e.CSFlightDate:date, e.CSChargeWeight:num, e.KNetAmt:num, e.LAgentSellAmt:num, e.MDiffForVat:num,"
        " e.NAdjCost:num, e.OAdjSell:num, e.VoucherNo:text"
    ),
    enrichment=Enrichment("aecs1", "AwbNo"),
    dedup=("JobNo", "AwbNo"),
    detail=AIR_EXPORT_DIMENSION,
)

AIR_IMPORT_AWB = HeaderSpec(
    name="air_import_awb",
    target="AirImportAWB_Table",
    source="aiaw1",
    columns=cols(
        "TrxNo, JobNo, AwbNo, MAwbNo:text, HAwbNo:text, ArrivalDateTime:date, AvailablePcs:num,"
        " ChargeWeight:num, CommodityDescription:text, ConsigneeName:text, CustomerName:text,"
        " DeliveryAgentName:text, JobDate:date, OriginName:text, ShipmentType:text, ShipMode:text,"
        " ShipperName:text"
    ),
    dedup=("JobNo",),
)

SEA_EXPORT_CARGO = DetailSpec(
    name="sea_export_cargo",
    target="SeaExportBLCargoDetail_Table",
    source="sebl2",
    columns=cols("BlNo:text, LineItemNo, ContainerNo:text, SealNo:text, ContainerType:text, GrossWeight:num, Pcs:num"),
    key="BlNo",
    header_key="BlNo",
    nonblank_key=True,
)

SEA_EXPORT_BL = HeaderSpec(
    name="sea_export_bl",
    target="SeaExportBL_SeaExportBooking_Table",
    source="sebl1",
    columns=cols(
        "TrxNo, JobNo, BookingNo:text, BlNo:text, BlIssuePlace:text, BlIssueDate:date, OBLNo:text,"
        " OriginalBlNo:text, BookingContainer:text, e.BookingDateTime:date, e.BookingCustomerName:text,"
        " e.BookingSeqNo:text, CommodityDescription:text, ConsigneeName:text, CustomerName:text,"
        " DeliveryAgentName:text, e.DeliveryType:text, DestCargoType:text, OriginName:text,"
        " PortOfLoadingName:text, DestName:text, PortOfDischargeName:text, PlaceOfDelivery:text,"
        " e.EtaDate:date, EtdDate:date, PlaceOfReceipt:text, MotherVesselName:text, VesselName:text,"
        " ShipmentType:text, ShipMode:text, ShipperName:text, VoyageNo:text, YardName:text"
    ),
    enrichment=Enrichment("sebk1", "BookingNo"),
    dedup=("JobNo", "BlNo"),
    detail=SEA_EXPORT_CARGO,
)

SEA_IMPORT_CARGO = DetailSpec(
    name="sea_import_cargo",
    target="SeaImportBLCargoDetail_Table",
    source="sibl2",
    columns=cols("TrxNo, LineItemNo, GoodsDescription01:text, ContainerNo:text, ContainerType:text, SealNo:text"),
    key="TrxNo",
    header_key="TrxNo",
    text_key=False,
    sorted_by_key=True,
)

SEA_IMPORT_BL = HeaderSpec(
    name="sea_import_bl",
    target="SeaImportB_Table",
    source="sibl1",
    columns=cols(
        "TrxNo, JobNo, BlNo:text, HBlNo:text, OBlNo:text, CargoType:text, CommodityCode:text,"
        " CommodityDescription:text, ConsigneeName:text, CustomerName:text, DeliveryOrderReadyRemark:text,"
        " OriginName:text, PortOfLoadingName:text, DestName:text, PortOfDischargeName:text,"
        " PlaceOfDelivery:text, EtaDate:date, EtdDate:date, PlaceOfReceipt:text, MasterGrossWeight:num,"
        " MasterPcs:num, MasterVolume:num, MotherVesselName:text, MotherVoyage:text, NotifyName:text,"
        " ShipmentType:text, ShipMode:text, ShippinglineCode:text, VesselName:text, VoyageNo:text"
    ),
    dedup=("JobNo",),
    batch_size=20,
    detail=SEA_IMPORT_CARGO,
)

CUSTOMS_PRIVILEGE = HeaderSpec(
    name="customs_privilege",
    target="CustomPrivilege_AE_SE_Table",
    source="sacb1",
    columns=cols("TrxNo, BookingNo, CustomsPrivilege:text, PaperlessTerminal:text, ApproveBy:text, ApproveDateTime:date"),
    not_null=("BookingNo",),
    dedup=("BookingNo",),
)

VENDOR_INVOICE_DETAIL = DetailSpec(
    name="vendor_invoice_detail",
    target="VendorInvoice_Detail_Table",
    source="plvi2",
    columns=cols(
        "TrxNo, LineItemNo, ItemCode:text, Description:text, Amt:num, CurrCode:text, LocalAmt:num,"
        " Qty:num, VatAmt:num, VatCode:text"
    ),
    key="TrxNo",
    header_key="TrxNo",
    text_key=False,
    sorted_by_key=True,
)

VENDOR_INVOICE = HeaderSpec(
    name="vendor_invoice",
    target="VendorInvoice_plvx_Table",
    source="plvi1",
    columns=cols(
        "TrxNo, RefNo, JobNo, InvoiceNo:text, ApplyToInvoice:text, AccCode:text, BankCode:text,"
        " VatCode:text, VatAmt:num, InvoiceAndVatLocalAmt:num, InvoiceDate:date, VoucherNo:text,"
        " VoucherType:text, e.VendorVatReceiptNo:text, e.VendorName:text, e.PaidAmt:num,"
        " e.TotalExmAmt:num, e.TotalStdAmt:num, e.TotalVatAmt:num, e.TotalZeroAmt:num,"
        " e.CurrCode:text, e.PayRefNo:text"
    ),
    enrichment=Enrichment("plvx1", "RefNo"),
    dedup=("RefNo",),
    detail=VENDOR_INVOICE_DETAIL,
)

CREDIT_INVOICE_DETAIL = DetailSpec(
    name="credit_invoice_detail",
    target="CreditInvoice_Detail_Table",
    source="ivcr2",
    columns=cols("TrxNo, LineItemNo, ItemCode:text, Description:text, BillTypeFlag:text, LocalAmt:num, Qty:num, VatCode:text"),
    key="TrxNo",
    header_key="TrxNo",
    text_key=False,
    sorted_by_key=True,
)

CREDIT_INVOICE = HeaderSpec(
    name="credit_invoice",
    target="CreditInvoice_Table",
    source="ivcr1",
    columns=cols(
        "TrxNo, RefNo, JobNo:text, InvoiceNo:text, ApplyToInvoice:text, AccCode:text, BankCode:text,"
        " AwbOrBlNo:text, BillingPartyCode:text, CustomerName:text, OriginName:text, PortOfLoadingName:text,"
        " DestName:text, PortOfDischargeName:text, EtaDate:date, EtdDate:date, Pcs:num,"
        " InvoiceAndVatLocalAmt:num, TotalExmAmt:num, TotalLocalVatAmt:num, TotalStdAmt:num,"
        " TotalZeroAmt:num, ShipperCode:text, VesselName:text"
    ),
    dedup=("RefNo",),
    detail=CREDIT_INVOICE_DETAIL,
)

CUSTOMER_RECEIPT_DETAIL = DetailSpec(
    name="customer_receipt_detail",
    target="CustomerReceipt_Detail_Table",
    source="slcr2",
    columns=cols(
        "TrxNo, LineItemNo, Description:text, AccCode:text, PaidInvoiceNo:text, PaidInvoiceTrxNo:num,"
        " ReceiptLocalAmt:num"
    ),
    key="TrxNo",
    header_key="TrxNo",
    text_key=False,
    sorted_by_key=True,
)

CUSTOMER_RECEIPT = HeaderSpec(
    name="customer_receipt",
    target="CustomerReceipt_Table",
    source="slcr1",
    columns=cols(
        "TrxNo, RefNo, BankAccCode:text, BankCode:text, BillCollectorCode:text, ChequeNo:text,"
        " CustomerName:text, PayMode:text, ReceiptNo:text, ReceiptType:text, ReceiptLocalAmt:num,"
        " ReceiptDate:date"
    ),
    dedup=("RefNo",),
    detail=CUSTOMER_RECEIPT_DETAIL,
)

SALES_LEDGER = HeaderSpec(
    name="sales_ledger",
    target="SalesLedgerTransaction_Table",
    source="sltx1",
    columns=cols("TrxNo, RefNo, CustomerName:text, InvoiceOrChequeNo:text, ApplyToInvoice:text, LocalAmt:num"),
)

# All ten load groups in the order one replication pass runs them.
ALL_LOADS = (
    JOB_MASTER,
    AIR_EXPORT_AWB,
    AIR_IMPORT_AWB,
    SEA_EXPORT_BL,
    SEA_IMPORT_BL,
    CUSTOMS_PRIVILEGE,
    VENDOR_INVOICE,
    CREDIT_INVOICE,
    CUSTOMER_RECEIPT,
    SALES_LEDGER,
)

# Declared source schemas of the twelve operational tables that every deployment has.
SOURCE_TYPES = {
    "jmjm1": "JobNo string, JobType string, ShipmentType string, StatusCode string, JobDate timestamp_ntz,"
    " CreateDateTime timestamp_ntz",
    "jpnl1": "JobNo string, TotalSalesAmt decimal(18,5), TotalCostAmt decimal(18,5), TotalPSalesAmt decimal(18,5),"
    " TotalPCostAmt decimal(18,5), TotalCBM decimal(18,5), TotalProfitAmt decimal(18,5),"
    " TotalProfitPercent decimal(18,5), TotalProfitPerCBM decimal(18,5)",
    "jmjm2": "JobNo string, LineItemNo int, ItemCode string, Description string, CustomerName string,"
    " CostAccCode string, CostAmt decimal(18,5), CostCurrCode string, CostVatCode string",
    "aeaw1": "TrxNo bigint, JobNo string, AwbNo string, MAwbNo string, AgentCode string, AirportDestName string,"
    " DestName string, BookingNo string, ConsigneeName string, CustomerName string, DeliveryAgentName string,"
    " DeliveryType string, ShipmentType string, ShipMode string, ShipperName string, DimType string,"
    " ArrivalDateTime timestamp_ntz, Dimension decimal(18,5), Pcs decimal(18,5)",
    "aecs1": "AwbNo string, AwbCode string, AwbType string, ConfirmOnBord string, FlightNo string, VoucherNo string,"
    " CSFlightDate timestamp_ntz, CSChargeWeight decimal(18,5), KNetAmt decimal(18,5), LAgentSellAmt decimal(18,5),"
    " MDiffForVat decimal(18,5), NAdjCost decimal(18,5), OAdjSell decimal(18,5)",
    "aeaw2": "AwbNo string, LineItemNo int, GrossWeight decimal(18,5), Dimension decimal(18,5), Height decimal(18,5),"
    " Length decimal(18,5), Width decimal(18,5), Pcs decimal(18,5)",
    "sebl1": "TrxNo bigint, JobNo string, BookingNo string, BlNo string, BlIssuePlace string, OBLNo string,"
    " OriginalBlNo string, BookingContainer string, CommodityDescription string, ConsigneeName string,"
    " CustomerName string, DeliveryAgentName string, DestCargoType string, OriginName string,"
    " PortOfLoadingName string, DestName string, PortOfDischargeName string, PlaceOfDelivery string,"
    " PlaceOfReceipt string, MotherVesselName string, VesselName string, ShipmentType string, ShipMode string,"
    " ShipperName string, VoyageNo string, YardName string, BlIssueDate timestamp_ntz, EtdDate timestamp_ntz",
    "sebk1": "BookingNo string, BookingCustomerName string, BookingSeqNo string, DeliveryType string,"
    " BookingDateTime timestamp_ntz, EtaDate timestamp_ntz",
    "sebl2": "BlNo string, LineItemNo int, ContainerNo string, SealNo string, ContainerType string,"
    " GrossWeight decimal(18,5), Pcs decimal(18,5)",
    "sacb1": "TrxNo bigint, BookingNo string, CustomsPrivilege string, PaperlessTerminal string, ApproveBy string,"
    " ApproveDateTime timestamp_ntz",
    "ivcr1": "TrxNo bigint, RefNo string, JobNo string, InvoiceNo string, ApplyToInvoice string, AccCode string,"
    " BankCode string, AwbOrBlNo string, BillingPartyCode string, CustomerName string, OriginName string,"
    " PortOfLoadingName string, DestName string, PortOfDischargeName string, ShipperCode string,"
    " VesselName string, EtaDate timestamp_ntz, EtdDate timestamp_ntz, Pcs decimal(18,5),"
    " InvoiceAndVatLocalAmt decimal(18,5), TotalExmAmt decimal(18,5), TotalLocalVatAmt decimal(18,5),"
    " TotalStdAmt decimal(18,5), TotalZeroAmt decimal(18,5)",
    "ivcr2": "TrxNo bigint, LineItemNo int, ItemCode string, Description string, BillTypeFlag string,"
    " VatCode string, LocalAmt decimal(18,5), Qty decimal(18,5)",
}


# Declared source schemas of the import and purchase tables.
IMPORT_AND_PURCHASE_TYPES = {
    "aiaw1": "TrxNo bigint, JobNo string, AwbNo string, MAwbNo string, HAwbNo string, CommodityDescription string,"
    " ConsigneeName string, CustomerName string, DeliveryAgentName string, OriginName string, ShipmentType string,"
    " ShipMode string, ShipperName string, ArrivalDateTime timestamp_ntz, JobDate timestamp_ntz,"
    " AvailablePcs decimal(18,5), ChargeWeight decimal(18,5)",
    "sibl1": "TrxNo bigint, JobNo string, BlNo string, HBlNo string, OBlNo string, CargoType string,"
    " CommodityCode string, CommodityDescription string, ConsigneeName string, CustomerName string,"
    " DeliveryOrderReadyRemark string, OriginName string, PortOfLoadingName string, DestName string,"
    " PortOfDischargeName string, PlaceOfDelivery string, PlaceOfReceipt string, MotherVesselName string,"
    " MotherVoyage string, NotifyName string, ShipmentType string, ShipMode string, ShippinglineCode string,"
    " VesselName string, VoyageNo string, EtaDate timestamp_ntz, EtdDate timestamp_ntz,"
    " MasterGrossWeight decimal(18,5), MasterPcs decimal(18,5), MasterVolume decimal(18,5)",
    "plvi1": "TrxNo bigint, RefNo string, JobNo string, InvoiceNo string, ApplyToInvoice string, AccCode string,"
    " BankCode string, VatCode string, VoucherNo string, VoucherType string, VatAmt decimal(18,5),"
    " InvoiceAndVatLocalAmt decimal(18,5), InvoiceDate timestamp_ntz",
    "plvx1": "RefNo string, VendorVatReceiptNo string, VendorName string, CurrCode string, PayRefNo string,"
    " PaidAmt decimal(18,5), TotalExmAmt decimal(18,5), TotalStdAmt decimal(18,5), TotalVatAmt decimal(18,5),"
    " TotalZeroAmt decimal(18,5)",
}

DECLARED_TYPES = SOURCE_TYPES | IMPORT_AND_PURCHASE_TYPES


def source_columns(table: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared source table, in declared order."""
    return re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", DECLARED_TYPES[table])
