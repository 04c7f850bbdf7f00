"""Gap-free row positions and running sums over a global order, without one task.

`row_number()` over an unpartitioned window moves every row into a single
partition.  Here the rows are range-sorted across the cluster instead, each row
is tagged with `monotonically_increasing_id()` (partition index in the upper 31
bits, record index in the lower 33 bits, as its documentation states), the
tagged result is checkpointed so the tags never change, and a small table of
per-partition totals turns local positions into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightsync.session import materialize

_LOCAL_BITS = 33


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "pos",
    start: int = 0,
    weight: str | None = None,
    running: str | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Add `name` = start + 1, 2, ... in `order`, and optionally a running sum.

    `order` must be a total order for the positions to be deterministic.  Rows that
    agree in all of it would meet in one task; with `repeats` they are told apart by
    where they lie in the stored input, so that many of them are spread over tasks.  When
    `weight` is given, `running` receives the inclusive running sum of that
    column in the same order.  The result is checkpointed in the shared
    checkpoint folder and can be reused by several jobs.
    """
    if repeats:
        df = materialize(df).withColumn("_seq_at", F.monotonically_increasing_id())
        order = [*order, F.col("_seq_at").asc()]
    tagged = materialize(df.sort(*order).drop("_seq_at").withColumn("_seq_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_seq_id"), _LOCAL_BITS)
    local = F.col("_seq_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    aggs = [F.count(F.lit(1)).alias("_seq_n")]
    if weight is not None:
        aggs.append(F.sum(F.col(weight)).alias("_seq_w"))
    # One row per partition of the sorted data: bounded by the partition count.
    totals = tagged.groupBy(part.alias("_seq_part")).agg(*aggs)
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_seq_part",
        F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"),
        *(
            [F.coalesce(F.sum("_seq_w").over(before), F.lit(0)).alias("_seq_woff")]
            if weight is not None
            else []
        ),
    )
    out = tagged.withColumn("_seq_part", part).join(F.broadcast(offsets), "_seq_part")
    out = out.withColumn(name, F.lit(start) + F.col("_seq_off") + local + F.lit(1))
    if weight is not None:
        within = Window.partitionBy("_seq_part").orderBy("_seq_id").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.withColumn(running, F.col("_seq_woff") + F.sum(F.col(weight)).over(within))
    return out.drop("_seq_id", "_seq_part", "_seq_off", "_seq_woff")


def prefix_bound(df: DataFrame, key: str, k: int, small: int = 100_000):
    """The last key of the first k rows in key order (NULLs first), and whether a NULL is among them.

    Excluding those rows is then `key > bound`, unless a NULL was among them:
    like SQL's `NOT IN`, a NULL in the excluded set excludes every row.
    Returns None when k < 1 or the table has fewer than k rows.  A small k
    takes an ordered limit of k rows; a large k numbers the keys across the
    cluster instead of merging k rows in one task.
    """
    if k < 1:
        return None
    keys = df.select(key)
    order = F.col(key).asc_nulls_first()
    if k <= small:
        row = (
            keys.orderBy(order)
            .limit(int(k))
            .agg(
                F.max(key).alias("m"),
                F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("nulls"),
            )
            .first()
        )
        return (row["m"], row["nulls"] > 0) if row["n"] == k else None
    numbered = with_position(keys, [order], name="_kth_pos")
    row = (
        numbered.where(F.col("_kth_pos") <= F.lit(int(k)))
        .agg(
            F.max(F.when(F.col("_kth_pos") == F.lit(int(k)), F.col(key))).alias("m"),
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("nulls"),
        )
        .first()
    )
    return (row["m"], row["nulls"] > 0) if row["n"] == k else None
