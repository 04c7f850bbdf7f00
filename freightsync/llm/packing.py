"""Best-fit packing of tokenised documents into training sequences.

The plan is made from the histogram of piece lengths alone: lengths, longest
first, go to the fullest sequences that still have room, many equal sequences
at a time.  The plan is a short list of runs, each giving consecutive slots to
pieces of one length; its size depends on the sequence length and not on the
number of documents.  Pieces then take the slot that has their rank among the
pieces of their length.

A document is its token ids and an end token, so null and empty texts have
length one.  Only documents longer than a sequence are cut; their first piece
takes the remainder and all others fill a sequence.  Repeated rows, null ids and
an empty table are allowed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightsync.llm.tokens import encode, encoder, load_ranks, rank_encoder, vocabulary_path
from freightsync.llm.words import small_batches
from freightsync.scratch import saved


@dataclass(frozen=True)
class Run:
    """Pieces `first_rank`.. of one length go to sequences `first_sequence`.., all at `offset`."""

    length: int
    first_rank: int
    first_sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over a histogram of lengths."""
    runs: list[Run] = []
    open_: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    sequences = 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
                used = min(number, left)
                leave(room, first + used, number - used)
            else:
                room, first = capacity, sequences
                used = max(1, left // (capacity // length))
                sequences += used
            runs.append(Run(length, rank, first, capacity - room))
            leave(room - length, first, used)
            rank, left = rank + used, left - used
    return runs


#: monotonically_increasing_id() counts a task's rows below this bit and tasks above it.
TASK_BIT = 33


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of `pieces`, by its column `length`, a sequence_id and an offset there.

    Lengths are from 1 to `capacity`.  The pieces are stored once, since their
    numbers must stay as they are between counting and placing.  Each task stores its
    pieces by length, so those of one length have consecutive numbers.
    """
    stored = saved(pieces.sortWithinPartitions("length").withColumn("_nth", F.monotonically_increasing_id()))
    task = F.shiftright("_nth", TASK_BIT).alias("_task")
    by_task = saved(stored.groupBy("length", task).agg(F.count("*").alias("n"), F.min("_nth").alias("_first")))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan(counts, capacity), key=lambda r: (r.length, r.first_rank))
    table = np.array([(r.length, r.first_rank, r.first_sequence, r.offset) for r in runs], np.int64).reshape(-1, 4).T
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task")) - F.col("n")
    starts = saved(by_task.select("length", "_task", (before - F.col("_first")).alias("_before")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = table
        first = np.searchsorted(lengths, np.arange(capacity + 2))
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            run = np.empty(len(length), np.int64)
            for value in np.unique(length):
                own = length == value
                low, high = first[value], first[value + 1]
                run[own] = low + np.searchsorted(ranks[low:high], rank[own], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[run] + rank - ranks[run]), pa.array(offsets[run])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    ranked = stored.withColumn("_task", task).join(starts, ["length", "_task"]).select(
        *(stored[c] for c in pieces.columns), (F.col("_before") + F.col("_nth")).alias("_rank")
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def token_pieces(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 2048,
    end_token: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids.

    `ids` are the token ids as little-endian unsigned 32-bit numbers.
    """
    vocabulary = vocabulary or vocabulary_path()
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(vocabulary))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary, lambda: rank_encoder(ranks.value))
        for batch in small_batches(batches):
            rows, numbers, starts, sizes, pieces = [], [], [], [], []
            for row, ids in enumerate(encode(batch["text"], words)):
                data, size = ids.astype("<u4").tobytes() + end, len(ids) + 1
                start, stop = 0, size % capacity or capacity
                if size <= capacity:
                    stop = size
                number = 0
                while start < size:
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    sizes.append(stop - start)
                    pieces.append(data[4 * start : 4 * stop])
                    start, stop, number = stop, stop + capacity, number + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(pieces, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document in `documents` lies, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
