"""Relational building blocks of the loads: filters, joins, ordering and dedup.

All operators take and return DataFrames and know nothing about freight data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightsync.functions.clean import trimmed_key

# Batches up to this many rows are small enough to broadcast as join filters.
BROADCAST_ROW_BOUND = 100_000


def filter_after_mark(df: DataFrame, cursor: str, mark: int | None) -> DataFrame:
    """Rows strictly after the high-water mark; all rows when there is no mark.

    The mark is bound as a literal so the predicate reaches the Parquet scan.
    """
    if mark is None:
        return df
    return df.where(F.col(cursor) > F.lit(int(mark)))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose columns are all present; '' and spaces pass."""
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def filter_not_deleted(df: DataFrame, status: str, code: str) -> DataFrame:
    """Drop soft-deleted rows: status equal to `code` after removing trailing spaces.

    Case is kept and a NULL status is dropped too, as SQL `!=` does.
    """
    return df.where(F.rtrim(F.col(status)) != F.lit(code))


def filter_key_nonblank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose key is neither NULL, '' nor only spaces."""
    return df.where(F.rtrim(F.col(column)) != F.lit(""))


def ascending(names: Sequence[str], first: str | None = None) -> list[Column]:
    """Batch order: `first` ascending, then each column ascending with NULLs first."""
    out = [F.col(first).asc()] if first else []
    return out + [F.col(n).asc_nulls_first() for n in names]


def descending(names: Sequence[str], first: str | None = None) -> list[Column]:
    """The exact reverse of `ascending`, used to keep the last row."""
    out = [F.col(first).desc()] if first else []
    return out + [F.col(n).desc_nulls_last() for n in names]


def keep_last(df: DataFrame, keys: Sequence[str], reverse_order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the last row of the batch order (the first of its reverse).

    Keys compare exactly and NULL keys form one group.  The `row_number() == 1`
    form lets Spark trim each group before the shuffle (a partial window group
    limit), so a hot key does not ship all of its rows to one task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*reverse_order)
    return df.withColumn("_keep_rn", F.row_number().over(w)).where(F.col("_keep_rn") == 1).drop("_keep_rn")


def keep_last_chain(
    df: DataFrame, keys: Sequence[str], reverse_order: Sequence[Column], scope: Sequence[str] = ()
) -> DataFrame:
    """Successive `keep_last` on each key, the second over the survivors of the first.

    `scope` columns (such as a run number) are added to every key.
    """
    for k in keys:
        df = keep_last(df, [*scope, k], reverse_order)
    return df


def first_rows_per_key(
    df: DataFrame, key: Column, order: Sequence[Column], n: int | None, rank_name: str = "_rank"
) -> DataFrame:
    """Rank rows within each key by `order` and keep the first `n` (all when None).

    Spark plans the `rank <= n` filter as a partial window group limit before the
    shuffle, so each task forwards at most n rows of a hot key.
    """
    ranked = df.withColumn(rank_name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    if n is None:
        return ranked
    return ranked.where(F.col(rank_name) <= n)


def semi_join_keys(
    detail: DataFrame,
    detail_key: str,
    keys: DataFrame,
    key: str,
    text: bool = True,
    bound: int | None = None,
) -> DataFrame:
    """Detail rows whose key equals one of `keys` (trailing spaces ignored for text).

    Never multiplies rows and NULL matches nothing.  When the key set has a
    known small bound (a limited batch) it is broadcast.  Otherwise both sides are
    shuffled: keys compress so well that their files say little about the memory a
    broadcast takes (adaptive execution splits a skewed key).
    """
    if text:
        right = keys.select(trimmed_key(F.col(key)).alias("_semi_key")).where(F.col("_semi_key").isNotNull())
        left_key = trimmed_key(detail[detail_key])
    else:
        right = keys.select(F.col(key).alias("_semi_key")).where(F.col("_semi_key").isNotNull())
        left_key = detail[detail_key]
    right = F.broadcast(right) if bound is not None and bound <= BROADCAST_ROW_BOUND else right.hint("merge")
    return detail.join(right, left_key == right["_semi_key"], "left_semi")


def exclude_keys(df: DataFrame, key: str, keys: DataFrame, keys_column: str) -> DataFrame:
    """Rows whose key (compared exactly) is not among `keys`; NULL keys in `keys` are ignored."""
    right = keys.select(F.col(keys_column).alias("_anti_key")).where(F.col("_anti_key").isNotNull())
    return df.join(right.hint("merge"), df[key] == right["_anti_key"], "left_anti")
