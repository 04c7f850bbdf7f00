"""One replication pass: every load group resumes from its target's mark.

For each group the pass takes the header target's mark, stores the header batch
once (so the lines are derived from exactly the rows that are published), appends
the lines and then the header.  The header is the commit point: the mark moves only
with it.  A pass that stops before it leaves at most lines behind, which the next
pass replaces, because it computes the same batch from the same mark.  Groups share no
data and run concurrently, each as distributed Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightsync.plans import specs
from freightsync.plans.loads import SPEC_DEFAULT, batch_size_of, detail_batch, header_batch, job_master_batch
from freightsync.plans.specs import HeaderSpec, JobMasterSpec
from freightsync.scratch import Scratch
from freightsync.sources.stores import ReplicaStore, Sources

AUDIT_SCHEMA = "target string, new_rows bigint, next_mark bigint"

# The groups whose sources exist in every deployment of the operational
# database, in the order one pass runs them.
CORE_LOADS: tuple[HeaderSpec | JobMasterSpec, ...] = (
    specs.JOB_MASTER,
    specs.AIR_EXPORT_AWB,
    specs.SEA_EXPORT_BL,
    specs.CUSTOMS_PRIVILEGE,
    specs.CREDIT_INVOICE,
    specs.SALES_LEDGER,
)


def mark_column(spec: HeaderSpec | JobMasterSpec) -> str:
    return spec.id_column if isinstance(spec, JobMasterSpec) else spec.cursor


@dataclass
class GroupLoad:
    """The next batch of one load group.

    The batch starts after `mark`, by default the target's own, and its partition is
    named after it; `options` are further arguments of the job master batch.  With a
    `pass_id` the header's partition carries that name too, which tells a restarted pass
    what it has already loaded.
    """

    spec: HeaderSpec | JobMasterSpec
    sources: Sources
    store: ReplicaStore
    batch_size: object = SPEC_DEFAULT
    mark: object = None
    pass_id: str | None = None
    options: dict[str, object] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    next_mark: object = None

    @property
    def batch(self) -> str:
        """The lines' partition."""
        return "mnone" if self.mark is None else f"m{self.mark}"

    @property
    def header_batch(self) -> str:
        return self.batch if self.pass_id is None else f"{self.batch}@{self.pass_id}"

    def header_rows(self) -> DataFrame:
        """The plan of the header batch."""
        n = batch_size_of(self.spec, self.batch_size)
        if isinstance(self.spec, JobMasterSpec):
            return job_master_batch(self.spec, self.sources, self.mark, batch_size=n, **self.options)
        return header_batch(self.spec, self.sources, self.mark, n)

    def append_lines(self, scratch: Scratch) -> DataFrame:
        """Store the header batch, append its lines, and return the stored headers."""
        detail = self.spec.detail
        key = F.rtrim(detail.header_key) if detail.text_key else F.col(detail.header_key)
        seen = Observation()
        counted = self.header_rows().observe(
            seen, F.count(F.lit(1)).alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
        )
        headers = scratch.save(counted)
        self.store.clear(detail.target, self.batch)
        self.counts[detail.target] = 0
        if seen.get["rows"]:
            lines = detail_batch(detail, headers, self.sources, seen.get["rows"], (seen.get["low"], seen.get["high"]))
            self.counts[detail.target], _ = self.store.append(detail.target, lines, self.batch)
        return headers

    def run(self) -> GroupLoad:
        """Load the group, unless this pass has already published its header."""
        target = self.spec.target
        if self.mark is None:
            self.mark = self.store.mark(target, mark_column(self.spec))
        if self.pass_id is not None:
            for batch in self.store.batches(target):
                if batch.endswith(f"@{self.pass_id}"):
                    return self._already_loaded(batch)
        with Scratch() as scratch:
            headers = self.header_rows() if self.spec.detail is None else self.append_lines(scratch)
            self.counts[target], highest = self.store.append(target, headers, self.header_batch, mark_column(self.spec))
        self.next_mark = self.mark if highest is None else highest
        return self

    def _already_loaded(self, batch: str) -> GroupLoad:
        self.mark = batch.removesuffix(f"@{self.pass_id}").removeprefix("m")
        self.next_mark = self.store.mark(self.spec.target, mark_column(self.spec))
        self.counts[self.spec.target] = self.store.read(self.spec.target, batch).count()
        if self.spec.detail is not None:
            lines = self.store.read(self.spec.detail.target, self.batch)
            self.counts[self.spec.detail.target] = 0 if lines is None else lines.count()
        return self

    def loaded_headers(self) -> DataFrame:
        """The appended header rows, read from the target."""
        return self.store.read(self.spec.target, self.header_batch)

    def loaded_lines(self) -> DataFrame:
        """The appended lines, read from the target in the order it wants."""
        detail = self.spec.detail
        lines = self.store.read(detail.target, self.batch)
        if lines is None:
            lines = detail_batch(detail, self.loaded_headers(), self.sources).limit(0)
        return lines.orderBy(detail.key) if detail.sorted_by_key else lines

    def audit(self) -> list[tuple[str, int, int | None]]:
        """(target, new_rows, next_mark) for the header and its detail target."""
        rows = [(self.spec.target, self.counts[self.spec.target], self.next_mark)]
        if self.spec.detail is not None:
            rows.append((self.spec.detail.target, self.counts[self.spec.detail.target], None))
        return rows


def replicate(
    spark: SparkSession,
    sources: Sources,
    store: ReplicaStore,
    loads: Sequence[HeaderSpec | JobMasterSpec] = CORE_LOADS,
    batch_size=SPEC_DEFAULT,
    pass_id: str | None = None,
    parallel_groups: int = 8,
    by_job: bool = False,
) -> DataFrame:
    """Run every load group once against `store` and return the per-target audit.

    With a `pass_id`, a restarted pass resumes: groups this pass already
    published are not loaded again, and the others compute their batch from
    their unchanged marks.  Without one, every call is a new pass.  `by_job`
    chooses jobs by those the target lacks instead of a row offset, so that a pass
    after an unlimited one finds nothing new.
    """

    def options(spec: HeaderSpec | JobMasterSpec) -> dict[str, object]:
        if not by_job or not isinstance(spec, JobMasterSpec):
            return {}
        loaded = store.read(spec.target)
        return {"loaded": spark.createDataFrame([], f"{spec.key} string") if loaded is None else loaded, "loaded_column": spec.key}

    groups = [GroupLoad(spec, sources, store, batch_size, pass_id=pass_id, options=options(spec)) for spec in loads]
    # Groups share no data, so their Spark jobs are submitted concurrently and
    # share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_groups, len(groups)))) as pool:
        finished = list(pool.map(GroupLoad.run, groups))
    return spark.createDataFrame([row for g in finished for row in g.audit()], AUDIT_SCHEMA)


def target_counts(spark: SparkSession, store: ReplicaStore, loads: Sequence[HeaderSpec | JobMasterSpec] = CORE_LOADS) -> DataFrame:
    """Rows each target holds: one count per target, computed on the cluster."""
    frames = []
    for spec in loads:
        for target in [spec.target] + ([spec.detail.target] if spec.detail is not None else []):
            df = store.read(target)
            if df is None:
                frames.append(spark.createDataFrame([(target, 0)], "target string, rows bigint"))
            else:
                frames.append(df.groupBy().count().selectExpr(f"'{target}' AS target", "CAST(count AS BIGINT) AS rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def publish_drain(
    store: ReplicaStore,
    spec: HeaderSpec | JobMasterSpec,
    drained: DataFrame,
    lines: DataFrame | None = None,
    mark: object = None,
) -> dict[str, int]:
    """Append every run of a drained load to its targets, as the repeated load would.

    The union of all runs is written once per target, lines first, as the batch
    that follows `mark`.  `drained` and `lines` carry a `run` column, which the
    targets do not store.  Returns the rows appended per target.
    """
    columns = [c.name for c in spec.columns] + ([spec.id_column] if isinstance(spec, JobMasterSpec) else [])
    batch = "mnone" if mark is None else f"m{mark}"
    counts = {}
    if lines is not None:
        store.clear(spec.detail.target, batch)
        counts[spec.detail.target], _ = store.append(spec.detail.target, lines.select(*[c.name for c in spec.detail.columns]), batch)
    counts[spec.target], _ = store.append(spec.target, drained.select(*columns), batch)
    return counts
