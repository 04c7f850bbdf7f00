"""Ready-to-run jobs over a folder of source tables stored as `<name>.parquet`.

Every job takes the Spark session and the source folder first and returns a
DataFrame; the keyword parameters are the load parameters (mark, batch size,
skip).  Batches, backlogs and drains append what they return to a replica, with
the other tables of their load group.  These are the entry points a data team schedules or inspects.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.operators.relational import filter_after_mark, filter_not_deleted
from freightsync.operators.sequence import prefix_bound
from freightsync.plans import amendments, billing, customs, drains, loads, parties, reports, shipments, specs
from freightsync.plans.replicate import GroupLoad, mark_column, publish_drain
from freightsync.scratch import result_folder, saved
from freightsync.session import materialize
from freightsync.sources.stores import FrameSources, ParquetSources, ReplicaStore
from freightsync.streaming import delivery


def sources(spark: SparkSession, source_dir: str) -> ParquetSources:
    return ParquetSources(spark, source_dir)


# --- single batches -----------------------------------------------------------


def _replica(spark: SparkSession, replica_dir: str | None) -> ReplicaStore:
    return ReplicaStore(spark, replica_dir) if replica_dir else ReplicaStore.temporary(spark)


def _appended(spark, source_dir, spec, mark, batch_size, replica_dir, lines=False, **options) -> DataFrame:
    """Append the group's next batch to a replica, lines before headers; return the headers or the lines.

    The replica is a fresh one unless `replica_dir` is given; then the batch
    starts after the replica's own mark unless `mark` is given too.
    """
    group = GroupLoad(spec, sources(spark, source_dir), _replica(spark, replica_dir), batch_size, mark, options=options).run()
    return group.loaded_lines() if lines else group.loaded_headers()


def job_master_batch(spark, source_dir, mark=None, skip=17, batch_size=10, replica_dir=None) -> DataFrame:
    """Next job master batch: jobs after the row offset, live only, with profit totals and ids."""
    return _appended(spark, source_dir, specs.JOB_MASTER, mark, batch_size, replica_dir, skip=skip)


def job_costing_batch(spark, source_dir, mark=None, skip=17, batch_size=10, replica_dir=None) -> DataFrame:
    """Costing lines of the jobs in the next job master batch."""
    return _appended(spark, source_dir, specs.JOB_MASTER, mark, batch_size, replica_dir, lines=True, skip=skip)


def job_master_key_cursor(spark, source_dir, loaded=None, mark=None, skip=17, batch_size=10, replica_dir=None) -> DataFrame:
    """Next job master batch chosen by the jobs already in the target (`loaded`, by default the replica's)."""
    if loaded is None and replica_dir:
        loaded = ReplicaStore(spark, replica_dir).read(specs.JOB_MASTER.target)
    if loaded is None:
        loaded = spark.createDataFrame([], "JobNo string")
    return _appended(
        spark, source_dir, specs.JOB_MASTER, mark, batch_size, replica_dir, skip=skip, loaded=loaded, loaded_column="JobNo"
    )


def air_export_awb_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Next air export waybill batch with flight details; last row per job, then per waybill."""
    return _appended(spark, source_dir, specs.AIR_EXPORT_AWB, mark, batch_size, replica_dir)


def air_export_dimension_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Dimension lines of the waybills in the next air export batch."""
    return _appended(spark, source_dir, specs.AIR_EXPORT_AWB, mark, batch_size, replica_dir, lines=True)


def sea_export_bl_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Next sea export B/L batch with booking details; last row per job, then per cleaned B/L."""
    return _appended(spark, source_dir, specs.SEA_EXPORT_BL, mark, batch_size, replica_dir)


def sea_export_cargo_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Container lines of the bills of lading in the next sea export batch."""
    return _appended(spark, source_dir, specs.SEA_EXPORT_BL, mark, batch_size, replica_dir, lines=True)


def customs_privilege_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Next customs privilege batch; the last approval per booking in the batch."""
    return _appended(spark, source_dir, specs.CUSTOMS_PRIVILEGE, mark, batch_size, replica_dir)


def credit_invoice_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Next customer invoice batch; the last row per document reference in the batch."""
    return _appended(spark, source_dir, specs.CREDIT_INVOICE, mark, batch_size, replica_dir)


def credit_invoice_detail_batch(spark, source_dir, mark=None, batch_size=10, replica_dir=None) -> DataFrame:
    """Invoice lines of the next customer invoice batch, ordered by TrxNo."""
    return _appended(spark, source_dir, specs.CREDIT_INVOICE, mark, batch_size, replica_dir, lines=True)


# --- whole backlogs -----------------------------------------------------------


def job_master_backlog(spark, source_dir, skip=17, replica_dir=None) -> DataFrame:
    """All remaining jobs as one job master batch, ids from 1."""
    return job_master_batch(spark, source_dir, None, skip, None, replica_dir)


def job_costing_backlog(spark, source_dir, skip=17, replica_dir=None) -> DataFrame:
    """Costing lines of every job in the job master backlog."""
    return job_costing_batch(spark, source_dir, None, skip, None, replica_dir)


def air_export_awb_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """The whole air export backlog as one batch."""
    return air_export_awb_batch(spark, source_dir, mark, None, replica_dir)


def air_export_dimension_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """Dimension lines of every waybill surviving the air export backlog."""
    return air_export_dimension_batch(spark, source_dir, mark, None, replica_dir)


def sea_export_bl_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """The whole sea export B/L backlog as one batch."""
    return sea_export_bl_batch(spark, source_dir, mark, None, replica_dir)


def sea_export_cargo_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """Container lines of every B/L surviving the sea export backlog."""
    return sea_export_cargo_batch(spark, source_dir, mark, None, replica_dir)


def customs_privilege_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """The whole customs privilege backlog: the latest approval per booking."""
    return customs_privilege_batch(spark, source_dir, mark, None, replica_dir)


def credit_invoice_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """The whole customer invoice backlog: the latest amendment per reference."""
    return credit_invoice_batch(spark, source_dir, mark, None, replica_dir)


def credit_invoice_detail_backlog(spark, source_dir, mark=None, replica_dir=None) -> DataFrame:
    """Invoice lines of every invoice surviving the backlog, ordered by TrxNo."""
    return credit_invoice_detail_batch(spark, source_dir, mark, None, replica_dir)


# --- current state ------------------------------------------------------------


def credit_invoice_current(spark, source_dir) -> DataFrame:
    """Latest amendment per document reference: the upsert view of the invoice replica."""
    return loads.current_rows(specs.CREDIT_INVOICE, sources(spark, source_dir))


def customs_privilege_current(spark, source_dir) -> DataFrame:
    """Latest approval per booking: the upsert view of the customs replica."""
    return loads.current_rows(specs.CUSTOMS_PRIVILEGE, sources(spark, source_dir))


# --- drains: the replica after repeating a load until it loads nothing --------


def _drained(spark, source_dir, spec, batch_size, replica_dir, lines=False, skip=0) -> DataFrame:
    """Append every remaining run of a group to a replica; return the appended headers or lines with `run`.

    The replica is a fresh one unless `replica_dir` is given.  Runs go on from
    its mark and are numbered from 1 in each call.  Headers are stored
    once and their lines derived from that copy, so both describe the same runs.
    """
    src = sources(spark, source_dir)
    store = _replica(spark, replica_dir)
    mark = store.mark(spec.target, mark_column(spec))
    if isinstance(spec, specs.JobMasterSpec):
        # The highest id counts as rows already read, just as it does for a single batch.
        loaded = int(mark or 0)
        drained = drains.job_master_drain(spec, src, loaded + skip, batch_size)
        drained = drained.withColumn(spec.id_column, F.col(spec.id_column) + F.lit(loaded).cast("bigint"))
    else:
        later = filter_after_mark(src.table(spec.source), spec.cursor, mark)
        drained = drains.header_drain(spec, FrameSources({spec.source: later}, src), batch_size)
    drained = saved(drained)
    details = saved(drains.detail_drain(spec, drained, src)) if spec.detail is not None else None
    publish_drain(store, spec, drained, details, mark)
    return details if lines else drained


def job_master_drain(spark, source_dir, skip=17, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the offset-cursor job master load appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, specs.JOB_MASTER, batch_size, replica_dir, skip=skip)


def job_costing_drain(spark, source_dir, skip=17, batch_size=10, replica_dir=None) -> DataFrame:
    """Costing lines each job master run brings, appended with their headers, with `run`."""
    return _drained(spark, source_dir, specs.JOB_MASTER, batch_size, replica_dir, lines=True, skip=skip)


def air_export_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the air export waybill load appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, specs.AIR_EXPORT_AWB, batch_size, replica_dir)


def air_export_dimension_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Dimension lines each air export run brings, appended with their waybills, with `run`."""
    return _drained(spark, source_dir, specs.AIR_EXPORT_AWB, batch_size, replica_dir, lines=True)


def sea_export_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the sea export B/L load appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, specs.SEA_EXPORT_BL, batch_size, replica_dir)


def sea_export_cargo_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Container lines each sea export run brings, appended with their B/Ls, with `run`."""
    return _drained(spark, source_dir, specs.SEA_EXPORT_BL, batch_size, replica_dir, lines=True)


def customs_privilege_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the customs privilege load appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, specs.CUSTOMS_PRIVILEGE, batch_size, replica_dir)


def credit_invoice_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the customer invoice load appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, specs.CREDIT_INVOICE, batch_size, replica_dir)


def credit_invoice_detail_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Invoice lines each customer invoice run brings, appended with their invoices, with `run`."""
    return _drained(spark, source_dir, specs.CREDIT_INVOICE, batch_size, replica_dir, lines=True)


def air_import_awb_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the air import waybill load appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, specs.AIR_IMPORT_AWB, batch_size, replica_dir)


def sea_import_bl_drain(spark, source_dir, batch_size=20, replica_dir=None) -> DataFrame:
    """Every run of the sea import B/L load, headers alone, appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, replace(specs.SEA_IMPORT_BL, detail=None), batch_size, replica_dir)


def vendor_invoice_drain(spark, source_dir, batch_size=10, replica_dir=None) -> DataFrame:
    """Every run of the vendor invoice load, headers alone, appended to a replica after its mark, with `run`."""
    return _drained(spark, source_dir, replace(specs.VENDOR_INVOICE, detail=None), batch_size, replica_dir)


def credit_invoice_repeat_refs(spark, source_dir, batch_size=10) -> DataFrame:
    """References that reach the invoice replica more than once because dedup sees one batch."""
    drained = drains.header_drain(specs.CREDIT_INVOICE, sources(spark, source_dir), batch_size)
    return drains.repeated_keys(drained, "RefNo")


def fanout_rows_lost(spark, source_dir, batch_size=10) -> DataFrame:
    """Enrichment rows a repeated load never delivers because a run boundary cut their header."""
    src = sources(spark, source_dir)
    frames = [
        drains.cut_fanout(spec, src, batch_size).select(F.lit(spec.enrichment.table).alias("join_name"), "*")
        for spec in (specs.AIR_EXPORT_AWB, specs.SEA_EXPORT_BL)
    ]
    return frames[0].unionByName(frames[1])


def replica_repeat_keys(spark, source_dir, batch_size=10) -> DataFrame:
    """Business keys that reach a header replica more than once because dedup sees one run."""
    src = sources(spark, source_dir)
    frames = [
        drains.repeated_business_keys(drains.header_drain(spec, src, batch_size), spec.target, spec.dedup)
        for spec in (specs.AIR_EXPORT_AWB, specs.SEA_EXPORT_BL, specs.CUSTOMS_PRIVILEGE, specs.CREDIT_INVOICE)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def drain_run_summary(spark, source_dir, batch_size=10, skip=17) -> DataFrame:
    """How many runs each header load needs to catch up from empty at this batch size.

    One row per header target: runs, rows appended over all runs and the mark
    the target ends at (highest TrxNo, or highest id for the job master).
    """
    src = sources(spark, source_dir)
    parts = [(specs.JOB_MASTER, drains.job_master_drain(specs.JOB_MASTER, src, skip, batch_size), specs.JOB_MASTER.id_column)]
    for spec in (specs.AIR_EXPORT_AWB, specs.SEA_EXPORT_BL, specs.CUSTOMS_PRIVILEGE, specs.CREDIT_INVOICE):
        parts.append((spec, drains.header_drain(spec, src, batch_size), spec.cursor))
    frames = [
        drained.agg(
            F.max("run").cast("bigint").alias("runs"),
            F.count(F.lit(1)).cast("bigint").alias("loaded_rows"),
            F.max(mark).cast("bigint").alias("last_mark"),
        ).select(F.lit(spec.target).alias("target"), "runs", "loaded_rows", "last_mark")
        for spec, drained, mark in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replica_missing_documents(spark, source_dir, batch_size=None) -> DataFrame:
    """Waybills and bills of lading that no run of a repeated load brings to the replica."""
    return reports.missing_documents(sources(spark, source_dir), batch_size)


def job_master_offset_drift(spark, source_dir, skip=17, batch_size=10) -> DataFrame:
    """Jobs the offset cursor reloads or never loads, compared with the key cursor."""
    return drains.offset_drift(specs.JOB_MASTER, sources(spark, source_dir), skip, batch_size)


# --- continuous delivery ------------------------------------------------------


def job_costing_stream(spark, source_dir, skip=17, sink_dir=None) -> DataFrame:
    """Costing lines streamed as they arrive, for every job the job master load accepts.

    The accepted jobs are those after the first `skip` in key order whose
    status is not soft-deleted.  Returns the delivered lines read back.
    """
    src = sources(spark, source_dir)
    spec = specs.JOB_MASTER
    jobs = src.table(spec.source)
    bound = prefix_bound(jobs, spec.key, skip)
    if bound is not None and not bound[1]:
        jobs = jobs.where(F.col(spec.key) > F.lit(bound[0]))
    elif skip > 0:
        jobs = jobs.limit(0)
    accepted = filter_not_deleted(jobs, spec.status, spec.deleted_code).select(spec.key)
    stream = delivery.read_stream(spark, delivery.table_glob(source_dir, "jmjm2"), delivery.source_schema("jmjm2"))
    rows = delivery.detail_lines_stream(stream, specs.JOB_COSTING, accepted, spec.key)
    base = sink_dir or result_folder(spark)
    delivery.append_to_files(rows, f"{base}/JobCosting_Table", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/JobCosting_Table")


def air_export_dimension_stream(spark, source_dir, sink_dir=None) -> DataFrame:
    """Dimension lines streamed as they arrive, for the waybills of the air export backlog."""
    src = sources(spark, source_dir)
    headers = materialize(loads.header_batch(specs.AIR_EXPORT_AWB, src, None, None).select("AwbNo"))
    stream = delivery.read_stream(spark, delivery.table_glob(source_dir, "aeaw2"), delivery.source_schema("aeaw2"))
    rows = delivery.detail_lines_stream(stream, specs.AIR_EXPORT_DIMENSION, headers, "AwbNo")
    base = sink_dir or result_folder(spark)
    delivery.append_to_files(rows, f"{base}/AirExportAWBDimension_Table", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/AirExportAWBDimension_Table")


def credit_invoice_stream(spark, source_dir, store_dir=None) -> DataFrame:
    """Customer invoices streamed into the replica, with the load's dedup on each micro-batch."""
    stream = delivery.read_stream(spark, delivery.table_glob(source_dir, "ivcr1"), delivery.source_schema("ivcr1"))
    base = store_dir or result_folder(spark)
    store = ReplicaStore(spark, f"{base}/replica")
    spec = specs.CREDIT_INVOICE
    delivery.append_with_batch_dedup(stream, spec, store, f"{base}/_checkpoint").awaitTermination()
    return store.read(spec.target)


# --- reports ------------------------------------------------------------------


def backlog_summary(spark, source_dir, marks=None) -> DataFrame:
    """Backlog size, TrxNo range and distinct dedup keys of each incremental source."""
    return reports.backlog_summary(sources(spark, source_dir), marks)


def enrichment_fanout(spark, source_dir) -> DataFrame:
    """Header rows that match several enrichment rows in the loads' left joins."""
    return reports.enrichment_fanout(sources(spark, source_dir))


def orphan_detail_lines(spark, source_dir) -> DataFrame:
    """Detail lines without a parent document, per detail source."""
    return reports.orphan_detail_lines(sources(spark, source_dir))


def dropped_detail_lines(spark, source_dir) -> DataFrame:
    """Lines whose header was read but removed by the backlog dedup."""
    return reports.dropped_detail_lines(sources(spark, source_dir))


def soft_deleted_jobs(spark, source_dir) -> DataFrame:
    """Jobs the job master load excludes as soft-deleted."""
    return reports.soft_deleted_jobs(sources(spark, source_dir))


def shipment_register(spark, source_dir) -> DataFrame:
    """All current shipments, air and sea, export and import, with their job's date and profit."""
    return shipments.shipment_register(sources(spark, source_dir))


def job_margin_check(spark, source_dir, job_no=None) -> DataFrame:
    """Each job's margin from its current invoices beside the stored profit summary; one job if `job_no` is given."""
    return billing.job_margins(sources(spark, source_dir), job_no)


def shipment_profit(spark, source_dir) -> DataFrame:
    """Each current shipment's share of its job's profit, by weight."""
    return shipments.shipment_profit(sources(spark, source_dir))


def billing_cube(spark, source_dir) -> DataFrame:
    """Billed amounts by month, customer and charge, with every subtotal."""
    return billing.billing_cube(sources(spark, source_dir))


def vendor_balance(spark, source_dir) -> DataFrame:
    """What is still owed to each vendor on the VAT receipts of its invoices, by currency."""
    return billing.vendor_balances(sources(spark, source_dir))


def amendment_log(spark, source_dir) -> DataFrame:
    """What each new version of an invoice or shipping document changed, column by column."""
    return amendments.amendment_log(sources(spark, source_dir))


def export_customs_check(spark, source_dir) -> DataFrame:
    """Whether the customs privilege of each export booking was approved before the goods left."""
    return customs.export_customs_check(sources(spark, source_dir))


def party_directory(spark, source_dir) -> DataFrame:
    """All companies that the documents name, with their spellings and roles."""
    return parties.party_directory(sources(spark, source_dir))


def source_schema_check(spark, source_dir) -> DataFrame:
    """Declared versus found type of every source column the loads read."""
    return reports.source_schema_check(spark, sources(spark, source_dir))


def source_blank_profile(spark, source_dir) -> DataFrame:
    """NULLs, blank text and zero dates per text or date-time source column."""
    return reports.source_blank_profile(sources(spark, source_dir))


def source_key_cardinality_approx(spark, source_dir) -> DataFrame:
    """Approximate distinct business keys per source key column."""
    return reports.source_key_cardinality_approx(sources(spark, source_dir))
