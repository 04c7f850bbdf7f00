"""Near-duplicate groups by MinHash, banding and exact verification.

Every distinct five-word window of a text counts once, however often it occurs.
Each window sends a Poisson process of arrivals to the registers of the text's
signature and stops as soon as no later arrival can win a register; two texts
agree in a register with the Jaccard similarity of their sets of windows, the
measure that links are verified by.  Texts that agree in a whole band of registers
are candidates, and a candidate link counts once that similarity is computed and
high enough.

Groups are the connected components of those links.  Equal texts are one node,
so copies cost nothing.  The members of a bucket are first compared with its lowest
and its highest one, which joins most groups.  Where a large bucket stays in several
groups, its texts are dealt anew by longer bands of further registers, which part texts
that only share a passage, and compared with representatives of their new buckets.  That
joins most of what belongs together.  Counting windows then shows which texts may still have
a link to another group, and those are compared with all members of narrow buckets.

Words are compared without regard to the case of A-Z.  Texts of one to four
words have one window, all their words.  Null counts as an empty text; texts
without words only match equal texts.  Repeated rows, null ids and further
columns of any name are allowed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightsync.llm.components import components
from freightsync.llm.native import free_name, possible_members, text_key
from freightsync.llm.words import Block, blocks, mix, same, small_batches, windows
from freightsync.scratch import Scratch, saved


@dataclass(frozen=True)
class NearDuplicateRules:
    """A link at 0.8 agrees in none of 25 bands of 5 registers once in 20,000 times."""

    words: int = 5
    similarity: float = 0.8
    bands: int = 25
    band_size: int = 5


def shingles(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct window of each text."""
    starts, ends, rows = block.words
    hashes = block.hash(starts, ends)
    size = np.bincount(rows, minlength=block.rows)[rows] if len(rows) else rows
    found = []
    for k in range(1, n + 1):
        part = size == k if k < n else size >= n
        grams, at = windows(hashes[part], rows[part], k)
        found.append((rows[part][at], grams))
    row, gram = (np.concatenate(x) for x in zip(*found, strict=True))
    first, _ = same(row, gram)
    kept = np.flatnonzero(first == np.arange(len(first)))
    return row[kept], gram[kept]


#: So few windows draw sixteen arrivals at a time, to save rounds.
FEW_WINDOWS = 20_000


def signatures(row: np.ndarray, gram: np.ndarray, weight: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """One signature of `size` registers per row; each holds the window that arrived first."""
    arrival = np.full(n_rows * size, np.inf)
    winner = np.zeros(n_rows * size, np.uint64)
    at, step = np.zeros(len(row)), 0
    while len(row):
        steps = np.arange(step + 1, step + (2 if len(row) > FEW_WINDOWS else 17), dtype=np.uint64)[:, None]
        step = int(steps[-1, 0])
        draw = mix(gram + steps * np.uint64(0xD1342543DE82EF95))
        gap = -np.log(((draw >> np.uint64(20)) + np.uint64(1)) * 2.0**-44) / weight
        arrivals = at + np.cumsum(gap, axis=0)
        slot = row * size + ((draw & np.uint64(0xFFFFF)) * np.uint64(size) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(arrival, slot.ravel(), arrivals.ravel())
        won = arrivals == arrival[slot]
        winner[slot[won]] = np.broadcast_to(gram, won.shape)[won]
        at = arrivals[-1]
        open_ = at < arrival.reshape(n_rows, size).max(axis=1)[row]
        row, gram, weight, at = row[open_], gram[open_], weight[open_], at[open_]
    return winner.reshape(n_rows, size)


def band_keys(signs: np.ndarray) -> np.ndarray:
    """One number for each band of each signature, from (texts, bands, registers)."""
    key = np.broadcast_to(np.arange(1, signs.shape[1] + 1, dtype=np.uint64), signs.shape[:2])
    for k in range(signs.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signs[:, :, k])
    return key


def band_hashes(column: pa.Array, rules: NearDuplicateRules) -> pa.Array:
    """For each text the hash of every band of its signature; none for texts without words."""
    lengths, values = [], []
    for block in blocks(column, lower=True):
        row, gram = shingles(block, rules.words)
        signs = signatures(row, gram, np.ones(len(row)), block.rows, rules.bands * rules.band_size)
        signs = signs.reshape(block.rows, rules.bands, rules.band_size)
        key = band_keys(signs)
        worded = np.bincount(row, minlength=block.rows) > 0
        lengths.append(worded * rules.bands)
        values.append(key[worded].reshape(-1).view(np.int64))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]) if lengths else np.zeros(1)
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()), pa.array(np.concatenate(values) if values else [], pa.int64())
    )


def _signed(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """doc_id, text_key and bands of (doc_id, text_key, text)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text_key"], band_hashes(b["text"], rules)], ["doc_id", "text_key", "bands"]
            )

    return docs.mapInArrow(sign, f"doc_id {kind}, text_key binary, bands array<bigint>")


def _window_sets(texts: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """The sorted 32-bit hashes of each text's distinct windows, as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            sets = []
            for block in blocks(b["text"], lower=True):
                row, gram = shingles(block, rules.words)
                key = np.unique((row.astype(np.uint64) << np.uint64(32)) | (gram >> np.uint64(32)))
                ends = np.searchsorted(key >> np.uint64(32), np.arange(block.rows + 1))
                low = key.astype(np.uint32)
                sets += [low[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([b["node"], pa.array(sets, pa.binary())], ["node", "grams"])

    return texts.mapInArrow(collect, "node bigint, grams binary")


def _ends(pairs: DataFrame) -> DataFrame:
    """Every node of the pairs (a, b) once; both columns are reduced before they meet."""
    one = lambda name: pairs.select(F.col(name).alias("node")).distinct()
    return one("a").unionByName(one("b")).distinct()


def _similar(pairs: DataFrame, grams: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sets of windows have a Jaccard similarity of at least `least`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                good.append(shared >= least * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = grams.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    right = grams.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(
        compare, "a bigint, b bigint"
    )


#: Registers per band, and bands, of each further deal.  Texts of similarity 0.8 agree in none of
#: the bands once in 1,500 times, texts of similarity 0.5 in any once in 7 and once in 40 times.
DEALS = ((8, 40), (12, 100))


def _dealt_anew(sets: DataFrame, size: int, bands: int, deal: int) -> DataFrame:
    """The buckets of each text (node, bucket) by registers that no earlier deal has used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            held = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["grams"]]
            row = np.repeat(np.arange(len(held)), [len(x) for x in held])
            gram = mix(np.concatenate(held).astype(np.uint64) + np.uint64((deal + 1) << 32))
            signs = signatures(row, gram, np.ones(len(row)), len(held), size * bands)
            buckets = band_keys(signs.reshape(len(held), bands, size)).view(np.int64)
            nodes = np.repeat(batch["node"].to_numpy(), bands)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(buckets.reshape(-1))], ["node", "bucket"])

    return sets.mapInArrow(run, "node bigint, bucket bigint")


def _further_links(
    links: DataFrame, grouped: DataFrame, sets: DataFrame, least: float, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """The links and groups after dealing the texts of `sets` anew.

    Each deal has longer bands, so its buckets hold fewer texts that are not similar.
    A member is compared with two representatives of its bucket, which each bucket
    draws by itself; a deal thus makes two pairs at most per member and band.
    """
    for deal in range(len(DEALS)):
        members = (
            scratch.save(_dealt_anew(sets, *DEALS[deal], deal))
            .join(grouped, "node", "left")
            .select("node", "bucket", F.coalesce("component", "node").alias("component"))
        )
        drawn = F.struct(F.xxhash64("node", "bucket").alias("draw"), "node", "component")
        mixed = scratch.save(
            members.groupBy("bucket")
            .agg(
                F.min(drawn).alias("low"),
                F.max(drawn).alias("high"),
                (F.min("component") < F.max("component")).alias("mixed"),
                (F.count("*") > 3).alias("wide"),
            )
            .filter("mixed")
        )
        apart = members.join(mixed, "bucket").select("node", "component", "wide", F.explode(F.array("low", "high")).alias("other"))
        pairs = scratch.save(
            apart.filter(F.col("component") != F.col("other.component"))
            .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"), "wide")
            .groupBy("a", "b")
            .agg(F.max("wide").alias("wide"))
        )
        more = scratch.save(_similar(pairs, sets, least))
        if more.limit(1).count():
            links = links.unionByName(more)
            grouped = scratch.save(components(links, scratch))
        # Buckets of up to three members have had all their pairs compared.
        left = _ends(pairs.filter("wide"))
        sets = scratch.save(sets.join(left, "node"))
        if not sets.limit(1).count():
            break
    return links, grouped


def _window_rows(sets: DataFrame) -> DataFrame:
    """One row per text and window (node, gram), with the number of the text's windows (size)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            held = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["grams"]]
            sizes = np.array([len(x) for x in held], np.int64)
            columns = [np.repeat(batch["node"].to_numpy(), sizes), np.concatenate(held).view(np.int32), np.repeat(sizes, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "gram", "size"])

    return sets.mapInArrow(run, "node bigint, gram int, size bigint")


#: Each count of shared windows tells sizes of texts apart in steps of this factor, first coarsely.
SIZE_STEPS = (1.1, 1.02, 1.02)
#: Registers per band, and bands, of the last deal.  Texts of similarity 0.8 agree in none of the
#: bands once in 20,000 times.
LAST_DEAL = (15, 280)


def _within_reach(rows: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """The windows of those texts that may be similar to a text of another group.

    Similar texts share at least `least / (1 + least)` of the sum of their sizes.  So a text can
    only have a link to texts of some size if that many of its windows occur in other groups'
    texts of that size.  Each window is counted once per size, however many texts hold it.
    What is left out leaves fewer windows for the others, hence the repetition.
    """
    for factor in SIZE_STEPS:
        step = math.log(factor)
        reach = math.ceil(-math.log(least) / step) + 1
        place = F.floor(F.log("size") / step + 1e-9)
        held = rows.groupBy("gram", place.alias("other")).agg(F.min("component").alias("low"), F.max("component").alias("high"))
        possible = (
            rows.join(held, "gram")
            .filter((F.abs(place - F.col("other")) <= reach) & F.expr("low <> component or high <> component"))
            .groupBy("node", "size", "other")
            .agg(F.count("*").alias("shared"))
            .filter(F.col("shared") >= (F.col("size") + F.exp(F.col("other") * step)) * least / (1 + least) - 1e-6)
        )
        rows = scratch.save(rows.join(possible.select("node").distinct(), "node"))
    return rows


def _links_between_groups(sets: DataFrame, grouped: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """The links between texts of `sets` that are in different groups.

    Most texts turn out to have none by counting their windows.  The others are dealt by long
    bands, whose buckets hold few texts that are not similar, and all members of a bucket that
    are in different groups are compared.
    """
    group = F.coalesce("component", "node").alias("component")
    rows = scratch.save(_window_rows(sets).join(grouped, "node", "left").select("node", "gram", "size", group))
    left = _within_reach(rows, least, scratch).select("node", "component").distinct()
    left = scratch.save(sets.join(left, "node"))
    members = scratch.save(_dealt_anew(left, *LAST_DEAL, len(DEALS))).join(left.select("node", "component"), "node")
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    members = scratch.save(members.join(mixed.select("bucket"), "bucket"))
    a, b = members.alias("a"), members.alias("b")
    met = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") < F.col("b.component")))
    pairs = scratch.save(met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    return scratch.save(_similar(pairs, sets, least))


def _linked_texts(docs: DataFrame, signed: DataFrame, rules: NearDuplicateRules, scratch: Scratch) -> DataFrame:
    """Each distinct text: text_key, the first id that has it, and its group's text_key and first id."""
    texts = scratch.save(
        signed.groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = texts.select("node", F.explode("bands").alias("bucket"))
    buckets = scratch.save(
        members.groupBy("bucket")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), (F.count("*") > 3).alias("wide"))
        .filter("low < high")
    )
    candidates = scratch.save(
        members.join(buckets, "bucket")
        .select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b"), "wide")
        .filter("a <> b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.max("wide").alias("wide"))
    )
    compared = _ends(candidates)
    keys = scratch.save(texts.select("node", "text_key").join(compared, "node"))
    wanted = possible_members(docs.select("text_key", "text"), keys, "text_key")
    grams = scratch.save(
        _window_sets(
            wanted.join(keys, "text_key").groupBy("node").agg(F.first("text").alias("text")),
            rules,
        )
    )
    closest = candidates.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b")
    links = scratch.save(_similar(closest, grams, rules.similarity))
    grouped = scratch.save(components(links, scratch))

    def apart(grouped: DataFrame) -> DataFrame:
        label = lambda name: grouped.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
        far = candidates.join(label("a"), "a", "left").join(label("b"), "b", "left")
        return far.filter("coalesce(group_a, a) <> coalesce(group_b, b)")

    pairs = apart(grouped).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = links.unionByName(scratch.save(_similar(pairs, grams, rules.similarity)))
    grouped = scratch.save(components(links, scratch))
    # In buckets of up to three members, all pairs have been compared by now.
    ends = apart(grouped).filter("wide").select("b").distinct()
    mixed = _ends(candidates.filter("wide").join(ends, "b"))
    unsettled = scratch.save(grams.join(mixed, "node"))
    if unsettled.limit(1).count():
        links, grouped = _further_links(links, grouped, unsettled, rules.similarity, scratch)
        rest = _links_between_groups(unsettled, grouped, rules.similarity, scratch)
        if rest.limit(1).count():
            grouped = scratch.save(components(links.unionByName(rest), scratch))
    named = scratch.save(
        texts.select("node", "text_key", "first_id")
        .join(grouped, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .drop("node")
    )
    heads = scratch.save(
        named.groupBy("component")
        .agg(F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "text_key")).alias("head"))
        .select("component", F.col("head.first_id").alias("cluster_id"), F.col("head.text_key").alias("head_key"))
    )
    return named.join(heads, "component").drop("component")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text")
    )


def near_duplicate_groups(
    docs: DataFrame, rules: NearDuplicateRules | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and cluster_id, the smallest id of its group."""
    rules = rules or NearDuplicateRules()
    keyed = _keyed(docs, id_col, text_col)
    with Scratch() as scratch:
        signed = scratch.save(_signed(keyed, rules))
        texts = scratch.save(_linked_texts(keyed, signed, rules, scratch))
        return saved(signed.select("doc_id", "text_key").join(texts, "text_key").select("doc_id", "cluster_id"))


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    rules = rules or NearDuplicateRules()
    keyed = _keyed(docs, id_col, text_col)
    with Scratch() as scratch:
        texts = _linked_texts(keyed, scratch.save(_signed(keyed, rules)), rules, scratch)
        key, head = free_name(docs, "head_key"), free_name(docs, "head_id")
        heads = saved(texts.filter("text_key = head_key").select(F.col("text_key").alias(key), F.col("first_id").alias(head)))
    same_row = (text_key(text_col) == F.col(key)) & F.col(id_col).eqNullSafe(F.col(head))
    return docs.join(heads, same_row).dropDuplicates([key]).select(*(docs[c] for c in docs.columns))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document in `documents`."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
