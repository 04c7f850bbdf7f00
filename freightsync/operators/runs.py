"""Which run of a repeated incremental load picks up each header.

A load that takes the first N joined rows after its mark, run after run, packs
headers into runs in cursor order: a header with w joined rows uses w slots; a
header that does not fit is cut, its remaining rows are lost, and the next run
starts after it.  Replaying that loop run by run would take one Spark job per
N rows.  Instead the headers are split into ordered chunks and the packing is
evaluated as a chain of small state machines: the state between chunks is how
many slots of the current run are already used.

1. each chunk computes its transfer table: for every entry state, the exit
   state and the number of runs started inside it.  States that cannot close
   a run inside the chunk follow one linear rule, so a chunk lists at most
   min(N, chunk weight) + 1 states;
2. the tables of neighbours are combined into one, round after round, until one
   table covers all chunks; on the way back down each table passes the entry
   state on to its parts (a parallel prefix in log n rounds);
3. each chunk replays its rows from its known entry state.

All steps are grouped pandas functions over bounded groups; nothing but the number
of chunks reaches Spark's driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightsync.operators.sequence import with_position
from freightsync.session import materialize

CHUNK_ROWS = 200_000

# The per-chunk functions run in Python workers, where this package may not be
# installed: ship them with each task instead of by import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def runs_of_unit_rows(df: DataFrame, position: str, capacity: int) -> DataFrame:
    """Run numbers when every header uses one slot: consecutive blocks of `capacity`."""
    return df.withColumn("run", ((F.col(position) - 1) / F.lit(capacity)).cast("long").cast("int") + 1)


def _table_for(weights: np.ndarray, capacity: int, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exit state and runs started in a chunk for each entry state in `states`."""
    n = len(weights)
    prefix = np.cumsum(weights, dtype=np.int64)
    before = np.concatenate(([0], prefix[:-1])) if n else np.zeros(0, dtype=np.int64)
    exit_from = np.zeros(n + 1, dtype=np.int64)
    starts_from = np.zeros(n + 1, dtype=np.int64)
    # A fresh run starting at header i ends at the first header j whose running
    # total reaches before[i] + capacity; the next fresh run starts at j + 1.
    ends = np.searchsorted(prefix, before + capacity, side="left")
    total = int(prefix[-1]) if n else 0
    for i in range(n - 1, -1, -1):
        j = ends[i]
        if j >= n:
            exit_from[i] = total - before[i]
            starts_from[i] = 1
        else:
            exit_from[i] = exit_from[j + 1]
            starts_from[i] = 1 + starts_from[j + 1]
    states = np.asarray(states, dtype=np.int64)
    # An open run with `used` slots taken closes at the first header whose
    # running total reaches the slots it has left; state 0 starts fresh.
    j = np.searchsorted(prefix, capacity - states, side="left") if n else np.full(len(states), n)
    inside = j < n
    nxt = np.minimum(j + 1, n)
    exits = np.where(states == 0, exit_from[0], np.where(inside, exit_from[nxt], states + total))
    starts = np.where(states == 0, starts_from[0], np.where(inside, starts_from[nxt], 0))
    return exits, starts


def _compact_table(weights: np.ndarray, capacity: int) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    """The transfer table without its linear part.

    Entry states 1 <= used < low cannot close a run inside the chunk, so their
    exit is used + total and they start no run; only state 0 and the states
    from `low` up are listed.  Returns (low, total, states, exits, starts).
    """
    total = int(np.sum(weights, dtype=np.int64))
    low = max(1, capacity - total)
    states = np.concatenate(([0], np.arange(low, capacity, dtype=np.int64)))
    exits, starts = _table_for(weights, capacity, states)
    return low, total, states, exits, starts


def _replay(weights: np.ndarray, capacity: int, used: int, runs_before: int) -> tuple[np.ndarray, np.ndarray]:
    """Run number and rows taken for each header of a chunk, from a known entry state."""
    run = np.empty(len(weights), dtype=np.int64)
    take = np.empty(len(weights), dtype=np.int64)
    current = runs_before
    for i, w in enumerate(weights):
        if used == 0:
            current += 1
        t = min(int(w), capacity - used)
        used += t
        if used == capacity:
            used = 0
        run[i] = current
        take[i] = t
    return run, take


TABLE = "level long, chunk long, used long, exit long, starts long, low long, total long"


def _step(table: pd.DataFrame, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exit state and runs started for each entry state, by one chunk's sorted table."""
    listed = (used == 0) | (used >= table["low"].iloc[0])
    at = np.minimum(np.searchsorted(table["used"].to_numpy(), used), len(table) - 1)
    exits = np.where(listed, table["exit"].to_numpy()[at], used + table["total"].iloc[0])
    return exits, np.where(listed, table["starts"].to_numpy()[at], 0)


def _in_order(tables: pd.DataFrame) -> list[pd.DataFrame]:
    return [t for _, t in tables.sort_values(["chunk", "used"]).groupby("chunk")]


def _table_frame(level: int, chunk: int, low: int, total: int, states, exits, starts) -> pd.DataFrame:
    return pd.DataFrame(
        {"level": level, "chunk": chunk, "used": states, "exit": exits, "starts": starts, "low": low, "total": total}
    )


def _combined(tables: pd.DataFrame, capacity: int, fan: int) -> pd.DataFrame:
    """One table that does what neighbouring chunks do one after the other."""
    total = sum(int(t["total"].iloc[0]) for t in _in_order(tables))
    low = max(1, capacity - total)
    states = np.concatenate(([0], np.arange(low, capacity, dtype=np.int64)))
    used, starts = states, np.zeros(len(states), np.int64)
    for table in _in_order(tables):
        used, started = _step(table, used)
        starts = starts + started
    return _table_frame(tables["level"].iloc[0] + 1, tables["chunk"].iloc[0] // fan, low, total, states, used, starts)


def chunk_entries(tables: DataFrame, chunks: int, capacity: int, fan: int = 16) -> DataFrame:
    """The entry state of every chunk and the runs started before it, from the chunks' tables."""
    levels = [tables]
    while chunks > 1:
        parent = (F.col("chunk") / F.lit(fan)).cast("long")
        combine = lambda pdf: _combined(pdf, capacity, fan)
        levels.append(materialize(levels[-1].groupBy(parent.alias("parent")).applyInPandas(combine, TABLE)))
        chunks = -(-chunks // fan)

    def hand_down(pdf: pd.DataFrame) -> pd.DataFrame:
        used, runs, rows = pdf["entry"].iloc[:1].to_numpy(), int(pdf["runs"].iloc[0]), []
        for table in _in_order(pdf):
            rows.append((table["chunk"].iloc[0], used[0], runs))
            used, started = _step(table, used)
            runs += int(started[0])
        return pd.DataFrame(rows, columns=["chunk", "entry", "runs"])

    entries = levels[-1].select("chunk", F.lit(0).cast("long").alias("entry"), F.lit(0).cast("long").alias("runs")).distinct()
    for level in reversed(levels[:-1]):
        above = entries.withColumnRenamed("chunk", "parent")
        parts = level.withColumn("parent", (F.col("chunk") / F.lit(fan)).cast("long")).join(above, "parent")
        entries = materialize(parts.groupBy("parent").applyInPandas(hand_down, "chunk long, entry long, runs long"))
    return entries


def assign_runs(
    df: DataFrame, cursor: str, weight: str, capacity: int, chunk_rows: int = CHUNK_ROWS, fan: int = 16
) -> DataFrame:
    """Add `run` (1, 2, ...) and `take` (rows of the header in that run) to each header.

    `df` has one row per header with a unique, non-null `cursor` and an integer
    `weight` >= 1 (its joined rows).  Every header lands in exactly one run.
    """
    capacity = int(capacity)
    numbered = with_position(df.select(cursor, weight), [F.col(cursor).asc()], name="_pos")
    chunked = numbered.withColumn("chunk", ((F.col("_pos") - 1) / F.lit(chunk_rows)).cast("long"))
    chunks = -(-numbered.count() // chunk_rows)

    def transfer(pdf: pd.DataFrame) -> pd.DataFrame:
        weights = pdf.sort_values("_pos")[weight].to_numpy(dtype=np.int64)
        low, total, states, exits, starts = _compact_table(weights, capacity)
        return _table_frame(0, pdf["chunk"].iloc[0], low, total, states, exits, starts)

    if chunks > 1:
        tables = materialize(chunked.groupBy("chunk").applyInPandas(transfer, TABLE))
        entered = chunked.join(chunk_entries(tables, chunks, capacity, fan), "chunk")
    else:
        entered = chunked.withColumn("entry", F.lit(0)).withColumn("runs", F.lit(0))

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        entry, runs = int(pdf["entry"].iloc[0]), int(pdf["runs"].iloc[0])
        run, take = _replay(pdf[weight].to_numpy(dtype=np.int64), capacity, entry, runs)
        return pd.DataFrame({cursor: pdf[cursor].to_numpy(), "run": run.astype(np.int32), "take": take})

    assigned = entered.groupBy("chunk").applyInPandas(replay, f"{cursor} {dict(df.dtypes)[cursor]}, run int, take long")
    return df.join(assigned, cursor)
