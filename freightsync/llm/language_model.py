"""Score texts with a bigram model kept in a log-frequency Bloom filter.

Tokens are words, A-Z in lower case, and an end token per text.  Training counts
every token and every pair of neighbours over all training texts.  Token counts
stay exact.  All pairs go to a Bloom filter: a pair with a count of level L is
entered L times, as (pair, 1) .. (pair, L), so repeated probes until the first
miss give back its quantised count.

A token w after h then has the probability

    (count(h, w) + M * unigram(w)) / (count(h, any) + M),

with quantised counts throughout, so probabilities add up to one but for the
filter's false hits, about one in a thousand probes.

The model is built in parts by token hash and broadcast in groups of at most
`most_bytes`.  The logarithm of a text's probability is a sum of terms that need
one part each, so a model of several groups takes as many passes over the texts, of
which only the sums are stored, and nothing is left out at any size.  Null texts are empty; repeated rows, null ids (held out)
and further columns of any name are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.llm.native import text_key
from freightsync.llm.words import Block, blocks, mix
from freightsync.scratch import Scratch, saved

END = np.uint64(0x5DEECE66D1234567)
BITS_PER_ENTRY = 24
FLUSH_TOKENS = 3_000_000


def _levels() -> np.ndarray:
    """The smallest count of each level: 1, 2, 3, 4, 5, 6, 7, 8, 10 .. in steps of about a quarter."""
    out = [1]
    while out[-1] < 1e13:
        out.append(max(out[-1] + 1, out[-1] * 5 // 4))
    return np.array(out, np.int64)


LEVELS = _levels()
#: The count that each level stands for; level 0 is an unseen pair.
VALUES = np.concatenate([[0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2])


def token_rows(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every token, and the token before it (the end token at a text's start)."""
    starts, ends, rows = block.words
    tokens = np.full(len(rows) + block.rows, END)
    tokens[np.arange(len(rows)) + rows] = block.hash(starts, ends)
    size = np.bincount(rows, minlength=block.rows) + 1
    before = np.concatenate([[END], tokens[:-1]])
    return tokens, np.repeat(np.arange(block.rows), size), before


def pair_keys(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """32 bits of the token, then 32 bits of the one before it."""
    return (tokens & np.uint64(0xFFFFFFFF00000000)) | (before >> np.uint64(32))


def part_edges(parts: int) -> np.ndarray:
    """The first hash of each part but the first; a part is a range of hashes."""
    return np.array([k * 2**64 // parts >> 32 << 32 for k in range(1, parts)], np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _entries(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter, and the bits there, that tell of (key, level)."""
    item = mix(keys + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    place = item % np.asarray(size, np.uint64)
    bits, spread = np.zeros(len(keys), np.uint64), mix(item)
    for k in range(6):
        bits |= np.uint64(1) << (spread >> np.uint64(6 * k) & np.uint64(63))
    return place.astype(np.int64), bits


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A Bloom filter of 64-bit words that holds each key once per level."""
    out = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        place, bits = _entries(keys[levels >= level], level, len(out))
        np.bitwise_or.at(out, place, bits)
    return out


@dataclass
class Model:
    """One group of parts: sorted tokens and contexts with their counts, and the filters of the parts."""

    low: int
    high: int
    tokens: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    masses: np.ndarray
    filters: np.ndarray
    edges: np.ndarray
    starts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each pair, by probing for one level after the other."""
        part = np.searchsorted(self.edges, keys, "right")
        start, size = self.starts[part], np.diff(self.starts)[part]
        level, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        while len(open_):
            place, bits = _entries(keys[open_], level[open_] + 1, size[open_])
            open_ = open_[self.filters[start[open_] + place] & bits == bits]
            level[open_] += 1
        return np.minimum(level, len(VALUES) - 1)


def _lookup(table: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The value of each key; 0 where the table lacks it."""
    if not len(table):
        return np.zeros(len(keys))
    unique, which = np.unique(keys, return_inverse=True)
    at = np.minimum(np.searchsorted(table, unique), len(table) - 1)
    return np.where(table[at] == unique, values[at], 0)[which]


def score_block(block: Block, model: Model, n: int, v: int, weight: float) -> dict[str, np.ndarray]:
    """What this group of parts adds to each text's counts and scores."""
    tokens, rows, before = token_rows(block)
    inside = lambda x: (x >= np.uint64(model.low)) & (x <= np.uint64(model.high))
    own = inside(tokens)
    count = _lookup(model.tokens, model.counts, tokens[own])
    share = (count + 0.1) / (n + 0.1 * (v + 1))
    pairs = VALUES[model.levels(pair_keys(tokens[own], before[own]))]
    after = inside(before)
    mass = _lookup(model.contexts, model.masses, (before[after] >> np.uint64(32)).astype(np.uint32))
    total = lambda row, x: np.bincount(row, x, block.rows)
    return {
        "n_tokens": total(rows[own], None),
        "n_known": total(rows[own], count > 0).astype(np.int64),
        "base_score": total(rows[own], np.log10(share)),
        "score": total(rows[own], np.log10(pairs + weight * share)) - total(rows[after], np.log10(mass + weight)),
    }


def _count(texts: DataFrame, parts: int) -> DataFrame:
    """Counts of tokens and pairs, as one row per part and some million tokens."""
    edges = part_edges(parts)

    def rows(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, before = (np.concatenate(x) for x in zip(*gathered, strict=True))
        columns = []
        for keys in (tokens, pair_keys(tokens, before)):
            keys, counts = np.unique(keys, return_counts=True)
            at = np.searchsorted(keys, edges)
            for values in (keys, counts.astype(np.uint32)):
                columns.append(pa.array([x.tobytes() for x in np.split(values, at)], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), *columns], ["part", "t", "tn", "p", "pn"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for block in blocks(batch["text"], lower=True):
                tokens, _, before = token_rows(block)
                gathered.append((tokens, before))
                size += len(tokens)
                if size >= FLUSH_TOKENS:
                    yield rows(gathered)
                    gathered, size = [], 0
        if gathered:
            yield rows(gathered)

    return texts.mapInArrow(count, "part bigint, t binary, tn binary, p binary, pn binary")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _merge(table: pa.Table) -> pa.Table:
    """All counts of one part: exact token counts, the filter of its pairs, and what contexts they give."""
    tokens, counts = summed(_joined(table["t"], np.uint64), _joined(table["tn"], np.uint32).astype(np.int64))
    pairs, seen = summed(_joined(table["p"], np.uint64), _joined(table["pn"], np.uint32).astype(np.int64))
    levels = np.searchsorted(LEVELS, seen, "right")
    contexts, masses = summed(pairs & np.uint64(0xFFFFFFFF), VALUES[levels])
    return pa.table(
        {
            "part": table["part"][:1],
            "n": [int(counts.sum())],
            "v": [len(tokens)],
            "tokens": [tokens.tobytes()],
            "counts": [counts.tobytes()],
            "filter": [build_filter(pairs, levels).tobytes()],
            "contexts": [contexts.tobytes()],
            "masses": [masses.tobytes()],
        }
    )


def _contexts(merged: DataFrame, parts: int) -> DataFrame:
    """How often each token was followed by a pair in the filter, by the token's own part."""
    edges = part_edges(parts) >> np.uint64(32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, m in zip(batch["contexts"].to_pylist(), batch["masses"].to_pylist(), strict=True):
                keys, masses = np.frombuffer(k, np.uint64), np.frombuffer(m, np.float64)
                at = np.searchsorted(keys, edges)
                columns = [pa.array([x.tobytes() for x in np.split(v, at)], pa.binary()) for v in (keys, masses)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), *columns], ["part", "contexts", "masses"])

    def merge(table: pa.Table) -> pa.Table:
        keys, masses = summed(_joined(table["contexts"], np.uint64), _joined(table["masses"], np.float64))
        return pa.table({"part": table["part"][:1], "contexts": [keys.astype(np.uint32).tobytes()], "masses": [masses.tobytes()]})

    kind = "part bigint, contexts binary, masses binary"
    return merged.select("contexts", "masses").mapInArrow(deal, kind).groupBy("part").applyInArrow(merge, kind)


def _groups(model: DataFrame, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of parts that take at most most_bytes together, and one part at least."""
    size = F.lit(0)
    for name in ("tokens", "counts", "filter", "contexts", "masses"):
        size = size + F.octet_length(name)
    first, total = 0, 0
    sizes = model.select("part", size.alias("bytes")).orderBy("part").collect()
    for row in sizes:
        if total and total + row["bytes"] > most_bytes:
            yield first, row["part"] - 1
            first, total = row["part"], 0
        total += row["bytes"]
    yield first, sizes[-1]["part"] if sizes else 0


def _load(model: DataFrame, low: int, high: int, parts: int) -> Model:
    """One group of parts, fetched part by part so that only the group itself is held."""
    edges = [0, *part_edges(parts).tolist(), 2**64]
    kinds = {"tokens": np.uint64, "counts": np.int64, "contexts": np.uint32, "masses": np.float64, "filter": np.uint64}
    held: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    words = np.ones(high - low + 1, np.int64)
    following = low
    for row in model.filter(F.col("part").between(low, high)).orderBy("part").toLocalIterator():
        # A part without a row has a filter of one empty word.
        held["filter"] += [np.zeros(1, np.uint64)] * (row["part"] - following)
        following = row["part"] + 1
        words[row["part"] - low] = len(row["filter"]) // 8
        for name, kind in kinds.items():
            held[name].append(np.frombuffer(row[name] or b"", kind))
    held["filter"] += [np.zeros(1, np.uint64)] * (high + 1 - following)
    whole = {name: np.concatenate([np.zeros(0, kind), *held.pop(name)]) for name, kind in kinds.items()}
    return Model(
        edges[low],
        edges[high + 1] - 1,
        whole["tokens"],
        # Every Python worker holds the group, so counts take no more bytes than the highest needs.
        whole["counts"].astype(np.min_scalar_type(int(whole["counts"].max(initial=0)))),
        whole["contexts"],
        whole["masses"],
        whole["filter"],
        np.array(edges[low + 1 : high + 1], np.uint64),
        np.concatenate([[0], np.cumsum(words)]),
    )


#: Bytes of text for each part of the model.  One task merges a part's counts in some ten times their size.
PART_BYTES = 8 << 20
SUMS = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}


def score_texts(
    docs: DataFrame,
    training: Column,
    weight: float = 1000.0,
    most_bytes: int = 96 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Learn from the rows where `training` holds; score all rows.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (unigrams) and score, both log10 probabilities.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(~training, F.lit(True)).alias("held_out"),
        text_key(text_col).alias("text_key"),
        F.col(text_col).cast("string").alias("text"),
    )
    kind = "part bigint, n bigint, v bigint, tokens binary, counts binary, filter binary, contexts binary, masses binary"
    with Scratch() as scratch:
        size = source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        parts = max(16, size // PART_BYTES)
        counted = _count(source.filter("not held_out").select("text"), parts)
        merged = scratch.save(counted.groupBy("part").applyInArrow(_merge, kind))
        model = scratch.save(merged.drop("contexts", "masses").join(_contexts(merged, parts), "part", "left"))
        n, v = merged.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()
        groups = list(_groups(model, most_bytes))
        sums = []
        for number, (low, high) in enumerate(groups):
            high = parts - 1 if number == len(groups) - 1 else high
            shared = spark.sparkContext.broadcast(_load(model, low, high, parts))

            def add(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    found = [score_block(b, shared.value, n, v, weight) for b in blocks(batch["text"], lower=True)]
                    if found:
                        columns = [pa.array(np.concatenate([f[name] for f in found]).astype(kind)) for name, kind in SUMS.items()]
                        yield pa.RecordBatch.from_arrays([batch["text_key"], *columns], ["text_key", *SUMS])

            fields = ", ".join(f"{name} {kind}" for name, kind in SUMS.items())
            sums.append(scratch.save(source.select("text_key", "text").mapInArrow(add, f"text_key binary, {fields}")))
            shared.destroy()
        # A text that several rows have is in each group's sums as often as it has rows.
        repeats = F.count("*") / len(groups)
        totals = reduce(DataFrame.unionByName, sums).groupBy("text_key").agg(
            *((F.sum(name) / repeats).cast(kind).alias(name) for name, kind in SUMS.items())
        )
        return saved(
            source.drop("text").join(totals, "text_key").select(
                "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
            )
        )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every text of `documents`; a tenth of the ids is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
