"""What a replica holds after a load is repeated from empty until it loads nothing.

Running a 10-row batch over and over would take one Spark job per batch.  The
runs are instead derived from the whole table in a few distributed passes:

* Cursor loads without enrichment: every header uses one slot, so run r holds
  the headers at positions (r-1)N+1 .. rN in cursor order.
* Cursor loads with an enrichment: a header with w joined rows uses w slots
  and is cut when they do not fit; `assign_runs` packs the headers.
* The job master's offset cursor: while runs are full, run r skips
  (r-1)N + S jobs, so its rows follow from a running count of joined rows; the
  few short runs at the end are stepped through with one small aggregate each.

Dedup then acts within each run, exactly as the single batch does.  Only the
first N enrichment rows of a key (in tie order) can ever be loaded, so the
join never needs more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightsync.functions.clean import trimmed_key
from freightsync.operators.relational import (
    ascending,
    descending,
    filter_not_deleted,
    filter_not_null,
    first_rows_per_key,
    keep_last_chain,
)
from freightsync.operators.runs import assign_runs, runs_of_unit_rows
from freightsync.operators.sequence import with_position
from freightsync.plans.loads import (
    ENRICHED,
    clean_columns,
    cleaned_enrichment,
    detail_runs,
    header_batch,
    tie_names,
)
from freightsync.plans.specs import HeaderSpec, JobMasterSpec
from freightsync.session import materialize
from freightsync.sources.stores import Sources


def header_drain(spec: HeaderSpec, sources: Sources, batch_size: int | None = 10) -> DataFrame:
    """All runs of a cursor load from an empty target, with `run` = 1, 2, ...

    Equals repeating `header_batch` with the mark set to the highest cursor
    loaded so far until a run returns nothing.
    """
    if batch_size is None:
        return header_batch(spec, sources, None, None).withColumn("run", F.lit(1))
    n = int(batch_size)
    src = filter_not_null(sources.table(spec.source), spec.not_null)
    ties = tie_names(spec.columns)
    if spec.enrichment is None:
        numbered = with_position(src, [F.col(spec.cursor).asc()], name="_pos")
        rows = runs_of_unit_rows(numbered, "_pos", n)
        out = rows.select(*clean_columns(spec.columns), "run")
    else:
        e = cleaned_enrichment(sources, spec.enrichment.table, spec.enrichment.key, spec.enriched_columns)
        packed = packed_headers(spec, sources, n, src, e)
        top = first_rows_per_key(e, F.col("_join_key"), ascending([ENRICHED + t for t in ties]), n)
        h = src.join(packed.select(spec.cursor, "run", "take"), spec.cursor)
        cond = (trimmed_key(h[spec.enrichment.key]) == top["_join_key"]) & (top["_rank"] <= h["take"])
        joined = h.join(top, cond, "left")
        out = joined.select(*clean_columns(spec.columns), "run")
    if spec.dedup:
        out = keep_last_chain(out, spec.dedup, descending(ties, spec.cursor), scope=["run"])
    return out


def packed_headers(
    spec: HeaderSpec, sources: Sources, batch_size: int, src: DataFrame | None = None, e: DataFrame | None = None
) -> DataFrame:
    """Each header of an enriched cursor load with its joined rows (`_w`), run and rows taken."""
    if src is None:
        src = filter_not_null(sources.table(spec.source), spec.not_null)
    if e is None:
        e = cleaned_enrichment(sources, spec.enrichment.table, spec.enrichment.key, spec.enriched_columns)
    fan = e.groupBy("_join_key").agg(F.count(F.lit(1)).alias("_fan"))
    weights = src.join(fan, trimmed_key(src[spec.enrichment.key]) == fan["_join_key"], "left").select(
        spec.cursor, F.coalesce(F.col("_fan"), F.lit(1)).alias("_w")
    )
    return assign_runs(weights, spec.cursor, "_w", int(batch_size))


def cut_fanout(spec: HeaderSpec, sources: Sources, batch_size: int = 10) -> DataFrame:
    """Headers whose joined rows were cut by a run boundary, with the rows that never load."""
    packed = packed_headers(spec, sources, batch_size).where(F.col("take") < F.col("_w"))
    keys = sources.table(spec.source).select(spec.cursor, F.col(spec.enrichment.key).alias("key_value"))
    return packed.join(keys, spec.cursor).select(
        F.col(spec.cursor).alias("TrxNo"),
        "key_value",
        "run",
        F.col("_w").cast("bigint").alias("matches"),
        F.col("take").cast("bigint").alias("loaded_rows"),
        (F.col("_w") - F.col("take")).cast("bigint").alias("lost_rows"),
    )


def repeated_business_keys(drained: DataFrame, target: str, keys: tuple[str, ...], cursor: str = "TrxNo") -> DataFrame:
    """Per dedup key of a drained header load: values loaded in more than one row."""
    frames = []
    for key in keys:
        frames.append(
            repeated_keys(drained, key, cursor).select(
                F.lit(target).alias("target"),
                F.lit(key).alias("key_column"),
                F.col(key).alias("key_value"),
                F.col("loads").cast("bigint"),
                F.col("first_trxno").cast("bigint"),
                F.col("last_trxno").cast("bigint"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def detail_drain(spec: HeaderSpec | JobMasterSpec, drained: DataFrame, sources: Sources) -> DataFrame:
    """Lines each run of a drained header load brings, with the run number."""
    return detail_runs(spec.detail, drained, sources)


def _job_weights(spec: JobMasterSpec, sources: Sources) -> DataFrame:
    """Every job in key order with its number of joined rows (0 when soft-deleted)."""
    jobs = sources.table(spec.source)
    live = filter_not_deleted(jobs.select(spec.key, spec.status), spec.status, spec.deleted_code).select(
        spec.key, F.lit(True).alias("_live")
    )
    e = sources.table(spec.enrichment.table)
    fan = e.groupBy(trimmed_key(F.col(spec.enrichment.key)).alias("_join_key")).agg(F.count(F.lit(1)).alias("_fan"))
    w = (
        jobs.select(spec.key)
        .join(live, spec.key, "left")
        .join(fan, trimmed_key(F.col(spec.key)) == fan["_join_key"], "left")
        .select(
            spec.key,
            F.when(F.col("_live").isNotNull(), F.coalesce(F.col("_fan"), F.lit(1))).otherwise(F.lit(0)).cast("long").alias("_w"),
        )
    )
    return w


def _job_rows(spec: JobMasterSpec, sources: Sources, positions: DataFrame, per_job: int | None) -> DataFrame:
    """Joined rows of live jobs with their global index g in key-then-tie order."""
    jobs = sources.table(spec.source)
    live = positions.where(F.col("_w") > 0)
    h = jobs.join(live, spec.key)
    e = cleaned_enrichment(sources, spec.enrichment.table, spec.enrichment.key, spec.enriched_columns)
    ties = [ENRICHED + t for t in tie_names(spec.columns)]
    top = first_rows_per_key(e, F.col("_join_key"), ascending(ties), per_job)
    joined = h.join(top, trimmed_key(h[spec.key]) == top["_join_key"], "left")
    return joined.withColumn("_g", F.col("_cum") - F.col("_w") + F.coalesce(F.col("_rank"), F.lit(1)))


def job_master_drain(
    spec: JobMasterSpec, sources: Sources, skip: int | None = None, batch_size: int | None = 10
) -> DataFrame:
    """All runs of the offset-cursor job master load from an empty target.

    Run r skips the first M_r + S jobs (M_r: rows loaded before it), keeps live
    jobs, and takes the first N joined rows, numbered M_r + 1, ...  While runs
    are full M_r = (r-1)N, so run r takes joined rows C(x_r)+1 .. C(x_r)+N
    where C(x) counts the joined rows of the first x jobs and x_r = (r-1)N + S.
    Once fewer than N rows remain beyond x, each run takes all of them; such
    short runs are stepped through in jumps, one small aggregate per jump.
    """
    s = spec.skip if skip is None else int(skip)
    n = None if batch_size is None else int(batch_size)
    weights = _job_weights(spec, sources)
    pos = with_position(weights, [F.col(spec.key).asc()], name="_pos", weight="_w", running="_cum")
    totals = pos.agg(F.count(F.lit(1)).alias("p"), F.coalesce(F.sum("_w"), F.lit(0)).alias("t")).first()
    jobs_total, rows_total = int(totals["p"]), int(totals["t"])

    def joined_before(x: int) -> int:
        if x <= 0:
            return 0
        if x >= jobs_total:
            return rows_total
        return int(pos.where(F.col("_pos") == F.lit(x)).select("_cum").first()[0])

    rows = materialize(_job_rows(spec, sources, pos, n))
    parts = []
    full_runs = 0
    if n is not None:
        # Thresholds x_r = (r-1)N + S that fall on a job position (or 0).
        marks = pos.where((F.col("_pos") >= F.lit(max(s, 1))) & ((F.col("_pos") - F.lit(s)) % F.lit(n) == 0)).select(
            (((F.col("_pos") - F.lit(s)) / F.lit(n)).cast("long") + 1).alias("run"), F.col("_cum").alias("_c")
        )
        if s == 0:
            marks = marks.unionByName(marks.sparkSession.createDataFrame([(1, 0)], "run long, _c long"))
        full = marks.where(F.lit(rows_total) - F.col("_c") >= F.lit(n))
        full = materialize(full)
        full_runs = full.count()
        slots = full.select("run", "_c", F.explode(F.sequence(F.col("_c") + 1, F.col("_c") + F.lit(n))).alias("_g"))
        parts.append(
            rows.join(slots, "_g").select(
                "*",
                (F.col("_g") - F.col("_c") + (F.col("run") - 1) * F.lit(n)).alias("_id"),
            )
        )
    # Short runs at the end: each takes every joined row beyond its threshold.
    loaded = full_runs * (n or 0)
    x0 = loaded + s
    if n is not None:
        # Fewer than N joined rows lie beyond the last full run, so the live
        # jobs there are fewer than N: a bounded list.
        tail = [
            (int(r["_pos"]), int(r["_cum"]))
            for r in pos.where((F.col("_pos") > F.lit(x0)) & (F.col("_w") > 0)).select("_pos", "_cum").collect()
        ]
        base = joined_before(x0)
    else:
        tail, base = None, None
    segments = _tail_segments(x0, loaded, full_runs + 1, rows_total, joined_before, pos, tail, base)
    if segments:
        seg = rows.sparkSession.createDataFrame(
            segments, "_run0 long, _repeats long, _c long, _rem long, _m long"
        )
        # A handful of segments, one per jump: a bounded broadcast side.  Only
        # rows past the first threshold can match, and those are fewer than N.
        first = min(c for _, _, c, _, _ in segments)
        tail_rows = rows.where(F.col("_g") > F.lit(first))
        tail = tail_rows.join(F.broadcast(seg), tail_rows["_g"] > seg["_c"])
        tail = tail.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_repeats") - 1)))
        parts.append(
            tail.select(
                "*",
                (F.col("_run0") + F.col("_j")).alias("run"),
                (F.col("_m") + F.col("_j") * F.col("_rem") + F.col("_g") - F.col("_c")).alias("_id"),
            )
        )
    if not parts:
        return _job_master_output(spec, rows.limit(0).withColumn("run", F.lit(1)).withColumn("_id", F.lit(0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return _job_master_output(spec, out)


def _tail_segments(x, loaded, run, rows_total, joined_before, pos, tail, base):
    """Step through the short runs at the end in jumps of identical runs.

    Each jump is (first run, repeats, joined rows before the threshold, rows
    per run, rows loaded before).  With `tail` (the live jobs past the last
    full run as (position, running count)) the steps need no Spark job.
    """
    segments = []
    while True:
        if tail is not None:
            before = [c for p, c in tail if p <= x]
            c = max(before) if before else base
            later = [p for p, _ in tail if p > x]
            nxt = min(later) if later else None
        else:
            c = joined_before(x)
            nxt = pos.where((F.col("_pos") > F.lit(x)) & (F.col("_w") > 0)).agg(F.min("_pos")).first()[0]
        rem = rows_total - c
        if rem <= 0 or nxt is None:
            return segments
        repeats = max(1, math.ceil((int(nxt) - x) / rem))
        segments.append((run, repeats, c, rem, loaded))
        run += repeats
        loaded += repeats * rem
        x += repeats * rem


def _job_master_output(spec: JobMasterSpec, rows: DataFrame) -> DataFrame:
    return rows.select(
        *clean_columns(spec.columns),
        F.col("_id").cast("bigint").alias(spec.id_column),
        F.col("run").cast("int").alias("run"),
    )


def offset_drift(spec: JobMasterSpec, sources: Sources, skip: int | None = None, batch_size: int | None = 10) -> DataFrame:
    """Jobs the offset cursor loads a different number of times than the key cursor.

    The key cursor loads every live job after the first `skip` exactly once
    (a job cut by a run boundary is in the target and never reconsidered), so
    key_loads is 1 for those jobs and 0 for the rest.
    """
    s = spec.skip if skip is None else int(skip)
    drained = job_master_drain(spec, sources, skip=s, batch_size=batch_size)
    offset_loads = drained.select(spec.key, "run").distinct().groupBy(spec.key).agg(F.count(F.lit(1)).alias("offset_loads"))
    weights = _job_weights(spec, sources)
    pos = with_position(weights, [F.col(spec.key).asc()], name="_pos")
    key_loads = pos.select(
        spec.key, F.when((F.col("_pos") > F.lit(s)) & (F.col("_w") > 0), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("key_loads")
    )
    both = key_loads.join(offset_loads, spec.key, "left").select(
        spec.key, F.coalesce(F.col("offset_loads"), F.lit(0)).cast("long").alias("offset_loads"), "key_loads"
    )
    return both.where(F.col("offset_loads") != F.col("key_loads"))


def repeated_keys(drained: DataFrame, key: str, cursor: str = "TrxNo") -> DataFrame:
    """Keys loaded more than once by a drain: loads, first and last cursor value."""
    return (
        drained.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min(cursor).alias("first_trxno"),
            F.max(cursor).alias("last_trxno"),
        )
        .where(F.col("loads") > 1)
    )


__all__ = [
    "detail_drain",
    "header_drain",
    "job_master_drain",
    "offset_drift",
    "repeated_keys",
]
