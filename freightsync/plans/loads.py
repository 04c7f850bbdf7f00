"""One incremental batch of a load, as a lazy DataFrame plan.

Header batch (cursor loads):  rows after the mark -> [not-null filter] ->
first N headers -> [left join enrichment] -> first N joined rows -> clean ->
[keep last per key, key after key].

Job master batch (offset loads): skip the first mark + S jobs in key order ->
drop soft-deleted jobs -> first N jobs -> left join -> first N joined rows ->
clean -> number from the mark.

Detail batch: lines whose parent key is in the header batch -> clean ->
[ordered by key].

With a batch size the plan touches at most N headers and at most N enrichment
rows per header, and the header keys are broadcast as a filter of bounded
size.  Without one (a backlog), the plan is a distributed join and
window dedup over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightsync.functions.clean import apply_rule, rounded_measure, trimmed_key
from freightsync.operators.relational import (
    ascending,
    descending,
    exclude_keys,
    filter_after_mark,
    filter_key_nonblank,
    filter_not_deleted,
    filter_not_null,
    first_rows_per_key,
    keep_last_chain,
    semi_join_keys,
)
from freightsync.operators.sequence import prefix_bound, with_position
from freightsync.plans.specs import Col, DetailSpec, HeaderSpec, JobMasterSpec
from freightsync.sources.stores import Sources

ENRICHED = "_e_"


class _Unset:
    def __repr__(self) -> str:
        return "spec default"


SPEC_DEFAULT = _Unset()


def batch_size_of(spec, batch_size) -> int | None:
    return spec.batch_size if batch_size is SPEC_DEFAULT else batch_size


def clean_columns(columns: Sequence[Col], enriched_prefix: str = ENRICHED) -> list[Column]:
    """The ordered target select list: each column cleaned by its rule.

    Enrichment columns arrive already cleaned under `enriched_prefix`; the rule
    is applied once more after the join (every rule is idempotent), so a header
    without an enrichment match gets NULL text and 0.00 measures.
    """
    out = []
    for c in columns:
        if c.enriched:
            out.append(apply_rule(F.col(enriched_prefix + c.name), c.rule).alias(c.name))
        else:
            out.append(apply_rule(F.col(c.name), c.rule).alias(c.name))
    return out


def cleaned_enrichment(sources: Sources, table: str, key: str, columns: Sequence[Col]) -> DataFrame:
    """Enrichment rows with their join key (trailing spaces removed) and cleaned columns.

    Measures are only rounded here.  Whether they fit the target is checked after
    the join, so rows that no header takes cannot fail a load.
    """
    e = sources.table(table)
    clean = lambda c: rounded_measure(F.col(c.name)) if c.rule == "num" else apply_rule(F.col(c.name), c.rule)
    return e.select(
        trimmed_key(F.col(key)).alias("_join_key"), *[clean(c).alias(ENRICHED + c.name) for c in columns]
    )


def tie_names(columns: Sequence[Col]) -> list[str]:
    """Cleaned enrichment columns in output order: the tie-break after the cursor."""
    return [c.name for c in columns if c.enriched]


def _join_enrichment(
    headers: DataFrame,
    header_key: str,
    enrichment: DataFrame,
    extra: Column | None = None,
) -> DataFrame:
    cond = trimmed_key(headers[header_key]) == enrichment["_join_key"]
    if extra is not None:
        cond = cond & extra
    return headers.join(enrichment, cond, "left").drop("_join_key")


def enriched_headers(
    spec: HeaderSpec | JobMasterSpec,
    sources: Sources,
    headers: DataFrame,
    header_key: str,
    per_header: int | None,
) -> DataFrame:
    """Left-join the enrichment onto `headers`, keeping only what a load can use.

    per_header: at most this many enrichment rows per key in tie order (the
    first N joined rows never hold more of one header).
    """
    enr = spec.enrichment
    ecols = spec.enriched_columns
    e = cleaned_enrichment(sources, enr.table, enr.key, ecols)
    ties = [ENRICHED + n for n in tie_names(spec.columns)]
    if per_header is not None:
        keys = headers.select(trimmed_key(F.col(header_key)).alias("_k")).where(F.col("_k").isNotNull())
        e = e.join(keys, e["_join_key"] == keys["_k"], "left_semi")
        e = first_rows_per_key(e, F.col("_join_key"), ascending(ties), per_header).drop("_rank")
    return _join_enrichment(headers, header_key, e)


def header_batch(
    spec: HeaderSpec,
    sources: Sources,
    mark: int | None = None,
    batch_size=SPEC_DEFAULT,
) -> DataFrame:
    """The next header batch of a cursor load, cleaned and deduplicated.

    Rows with cursor > mark (all when mark is None), the first `batch_size`
    joined rows in cursor order with ties broken by the cleaned enrichment
    columns (ascending, NULLs first), then the last row per dedup key, key
    after key.  `batch_size=None` takes the whole backlog as one batch.
    """
    n = batch_size_of(spec, batch_size)
    h = filter_not_null(filter_after_mark(sources.table(spec.source), spec.cursor, mark), spec.not_null)
    if n is not None:
        # Each header yields at least one joined row, so the first n joined rows
        # come from the first n headers.
        h = h.orderBy(F.col(spec.cursor).asc()).limit(int(n))
    if spec.enrichment is not None:
        h = enriched_headers(spec, sources, h, spec.enrichment.key, per_header=n)
    ties = tie_names(spec.columns)
    if n is not None:
        # Before cleaning, which fails on measures that do not fit: only rows of the batch may.
        h = h.orderBy(*ascending([ENRICHED + t for t in ties], spec.cursor)).limit(int(n))
    out = h.select(*clean_columns(spec.columns))
    if spec.dedup:
        out = keep_last_chain(out, spec.dedup, descending(ties, spec.cursor))
    return out


def detail_batch(
    detail: DetailSpec,
    headers: DataFrame,
    sources: Sources,
    bound: int | None = None,
    keys: tuple | None = None,
) -> DataFrame:
    """Lines of the header batch, cleaned; ordered by key where the target wants it.

    A line loads once however often its parent appears in the batch; repeated
    source lines stay repeated.  NULL keys match nothing.  `keys` are the batch's
    lowest and highest key, which let the scan skip row groups outside that range.
    """
    lines = sources.table(detail.source)
    if keys is not None and None not in keys:
        lines = lines.where(key_range(F.col(detail.key), *keys))
    if detail.nonblank_key:
        lines = filter_key_nonblank(lines, detail.key)
    lines = semi_join_keys(lines, detail.key, headers, detail.header_key, text=detail.text_key, bound=bound)
    out = lines.select(*clean_columns(detail.columns))
    if detail.sorted_by_key:
        out = out.orderBy(F.col(detail.key).asc())
    return out


def key_range(key: Column, low, high) -> Column:
    """A filter for the scan that passes every key from `low` to `high`, trailing spaces ignored."""
    above = key >= F.lit(low)
    if not isinstance(high, str):
        return above & (key <= F.lit(high))
    # '!' follows the space, so `high` with trailing spaces sorts before it; a control
    # character in `high` would sort before the space.
    return above & (key < F.lit(high + "!")) if min(high, default=" ") >= " " else above


def detail_runs(detail: DetailSpec, headers: DataFrame, sources: Sources, scope: str = "run") -> DataFrame:
    """Lines of every (run, header key) pair of a drained header table, with the run."""
    lines = sources.table(detail.source)
    if detail.nonblank_key:
        lines = filter_key_nonblank(lines, detail.key)
    if detail.text_key:
        pairs = headers.select(F.col(scope), trimmed_key(F.col(detail.header_key)).alias("_pk"))
        lkey = trimmed_key(lines[detail.key])
    else:
        pairs = headers.select(F.col(scope), F.col(detail.header_key).alias("_pk"))
        lkey = lines[detail.key]
    pairs = pairs.where(F.col("_pk").isNotNull()).distinct()
    joined = lines.join(pairs, lkey == pairs["_pk"], "inner")
    return joined.select(*clean_columns(detail.columns), F.col(scope))


def _number_from(df: DataFrame, order: Sequence[Column], start: int, name: str, bounded: bool) -> DataFrame:
    if bounded:
        # At most one batch of rows: a single ordered window is fine.
        return df.withColumn(name, (F.lit(start) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))
    return with_position(df, order, name=name, start=start, repeats=True).withColumn(name, F.col(name).cast("bigint"))


def job_master_batch(
    spec: JobMasterSpec,
    sources: Sources,
    mark: int | None = None,
    skip: int | None = None,
    batch_size=SPEC_DEFAULT,
    loaded: DataFrame | None = None,
    loaded_column: str | None = None,
) -> DataFrame:
    """The next job master batch, numbered with consecutive ids after `mark`.

    Offset cursor (loaded is None): jobs in key order after the first
    coalesce(mark, 0) + skip rows, counted before any filter.  Key cursor:
    after the first `skip` rows, jobs whose key is in `loaded` are excluded
    instead.  Then soft-deleted jobs are dropped, the enrichment is left-joined,
    the first `batch_size` joined rows are kept in key order (ties by the
    cleaned enrichment columns, ascending, NULLs first) and cleaned, and
    id = coalesce(mark, 0) + 1, 2, ... in that order.  No dedup.
    """
    n = batch_size_of(spec, batch_size)
    s = spec.skip if skip is None else int(skip)
    base = 0 if mark is None else int(mark)
    jobs = sources.table(spec.source)
    key = spec.key
    offset = s if loaded is not None else base + s
    if offset > 0:
        bound = prefix_bound(jobs, key, offset)
        if bound is None or bound[1]:
            # Fewer rows than the offset, or a NULL key in the skipped prefix.
            jobs = jobs.limit(0)
        else:
            jobs = jobs.where(F.col(key) > F.lit(bound[0]))
    if loaded is not None:
        jobs = exclude_keys(jobs, key, loaded, loaded_column or key)
    jobs = filter_not_deleted(jobs, spec.status, spec.deleted_code)
    if n is not None:
        jobs = jobs.orderBy(F.col(key).asc()).limit(int(n))
    if spec.enrichment is not None:
        jobs = enriched_headers(spec, sources, jobs, spec.enrichment.key, per_header=n)
    if n is not None:
        jobs = jobs.orderBy(*ascending([ENRICHED + t for t in tie_names(spec.columns)], key)).limit(int(n))
    out = jobs.select(*clean_columns(spec.columns))
    order = ascending(tie_names(spec.columns), key)
    return _number_from(out, order, base, spec.id_column, bounded=n is not None)


def current_rows(spec: HeaderSpec, sources: Sources) -> DataFrame:
    """Latest row per first dedup key over the whole source, cleaned as the load cleans.

    The upsert view of a replica: for loads without enrichment the latest row
    of a key always survives its batch, so this equals the last row per key
    of the drained replica for any batch size.
    """
    h = filter_not_null(sources.table(spec.source), spec.not_null)
    out = h.select(*clean_columns(spec.columns))
    return keep_last_chain(out, spec.dedup[:1], descending([], spec.cursor))
