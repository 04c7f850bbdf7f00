"""Hard negatives for contrastive training, mined by a secondary sort.

Every anchor is compared with all rows.  Its positives are the most similar rows of
its label.  Each positive opens a window of scores, relative to its own, and the
most similar rows of other labels within that window are its hard negatives.

Anchors are handed to the tasks in blocks of bounded size, and each task scores its
rows against a block by matrix products.  A task passes on no more than each anchor's
best rows: first those of its label, and once the positives are known, those in their
windows.  These pairs are partitioned by anchor and sorted by descending score.  An
iterator then reads each anchor's pairs in turn, opens a window at every positive, and
writes negatives as they come, so no anchor's pairs are held together.

A component x becomes floor(scale * x), and scores are exact as long as they stay below
2**40.  Equal scores rank by smaller id.  Rows with a null id, label or vector, or with a
null or non-finite component, take no part.  Of rows with one id, the one with the
smallest label, then vector, counts.  Missing components of short vectors are 0.  Empty
tables and further columns of any name are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightsync.scratch import Scratch, saved


@dataclass(frozen=True)
class MiningRules:
    """Windows reach from `low` to `high` percent of the positive's score."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    scale: int = 256
    #: Anchors that the tasks compare with all rows in one pass.
    anchors_at_once: int = 32_768


#: Anchors whose scores a task holds at a time.
SLICE = 128
NONE = -(1 << 62)


def whole_vectors(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """One row of `size` whole numbers per vector."""
    ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (np.diff(ends) == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(column), size))
    for row, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        out[row, : j - i] = values[i:j][:size]
    return out


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n highest scores along the last axis, and their ids; equal scores by smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :n]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def best_columns(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of `scores`, its n best allowed columns; `ids` of the columns ascend."""
    width = scores.shape[1]
    # Scores and places in one number, so that all numbers differ.
    packed = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), NONE)
    if width > n:
        packed = -np.partition(-packed, n - 1, axis=1)[:, :n]
    found = packed != NONE
    place = width - 1 - packed % width
    return np.where(found, packed // width, NONE), np.where(found, ids[np.where(found, place, 0)], NONE)


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, and the scores of their positives where they are known."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    opened: np.ndarray | None = None


def _best_pairs(rows: DataFrame, block, rules: MiningRules) -> DataFrame:
    """What each task found best for each anchor: positives, or negatives where the block's windows are open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = block.value
        windows = 1 if anchors.opened is None else rules.positives
        n = rules.positives if anchors.opened is None else rules.negatives
        kept = np.full((2, len(anchors.ids), windows, n), NONE)
        for batch in batches:
            batch = batch.sort_by("id")
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            vectors = whole_vectors(batch["vector"], anchors.vectors.shape[1], rules.scale).T
            for at in range(0, len(anchors.ids) if len(ids) else 0, SLICE):
                part = slice(at, at + SLICE)
                scores = (anchors.vectors[part] @ vectors).astype(np.int64)
                alike = anchors.labels[part, None] == labels
                for w in range(windows):
                    if anchors.opened is None:
                        allowed = alike & (anchors.ids[part, None] != ids)
                    else:
                        positive = anchors.opened[part, w, None]
                        allowed = ~alike & (100 * scores >= rules.low * positive) & (100 * scores <= rules.high * positive)
                        allowed &= positive != NONE
                    found = best_columns(scores, allowed, ids, n)
                    both = (np.concatenate([old, new], axis=1) for old, new in zip(kept[:, part, w], found, strict=True))
                    kept[0, part, w], kept[1, part, w] = best(*both, n)
        anchor, window, place = np.nonzero(kept[0] != NONE)
        pairs = np.stack([anchors.ids[anchor], *kept[:, anchor, window, place]])
        pairs = np.unique(pairs, axis=1)  # a row may lie in several windows
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["anchor_id", "score", "id"])

    return rows.mapInArrow(run, "anchor_id bigint, score bigint, id bigint")


def _positives(pairs: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def _mined(pairs: DataFrame, rules: MiningRules) -> DataFrame:
    """Read each anchor's pairs by descending score; positives open windows, negatives go to all open ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, open_ = None, []
        for batch in batches:
            out = []
            for anchor_id, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor_id != anchor:
                    anchor, open_ = anchor_id, []
                if not negative:
                    open_.append([row, score, 0])
                    continue
                for window in open_:
                    positive, top, written = window
                    if written < rules.negatives and rules.low * top <= 100 * score <= rules.high * top:
                        window[2] += 1
                        out.append((anchor, positive, window[2], row, top, score))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    keys = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return keys.select("anchor_id", "score", "negative", "id").mapInArrow(
        run,
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint",
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rules: MiningRules | None = None,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and positive the ranked negatives, with both scores.

    `is_anchor` is a condition on the column `id`.
    """
    rules = rules or MiningRules()
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    with Scratch() as scratch:
        rows = scratch.save(
            vectors.select(
                F.col(id_col).cast("long").alias("id"),
                F.col(label_col).cast("long").alias("label"),
                F.col(vector_col).cast("array<double>").alias("vector"),
            )
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
            .groupBy("id")
            .agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.label", "row.vector")
        )
        anchors = rows.filter(is_anchor)
        number, size = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
        groups = -(-number // rules.anchors_at_once)
        found = []
        for group in range(groups):
            own = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow().combine_chunks()
            if not len(own):
                continue
            matrix = whole_vectors(own["vector"].combine_chunks(), size, rules.scale)
            ids = own["id"].to_numpy()
            block = Anchors(ids, own["label"].to_numpy(), matrix)
            positives = scratch.save(_positives(_best_pairs(rows, spark.sparkContext.broadcast(block), rules), rules.positives))
            opened = np.full((len(ids), rules.positives), NONE)
            order = np.argsort(ids)
            scores = positives.select("anchor_id", "rank", "score").toArrow()
            at = order[np.searchsorted(ids[order], scores["anchor_id"].to_numpy())]
            opened[at, scores["rank"].to_numpy() - 1] = scores["score"].to_numpy()
            windows = spark.sparkContext.broadcast(Anchors(block.ids, block.labels, matrix, opened))
            negatives = scratch.save(_best_pairs(rows, windows, rules))
            found += [positives.drop("rank").withColumn("negative", F.lit(False)), negatives.withColumn("negative", F.lit(True))]
        if not found:
            empty = "anchor_id bigint, score bigint, id bigint, negative boolean"
            found = [spark.createDataFrame([], empty)]
        pairs = found[0]
        for more in found[1:]:
            pairs = pairs.unionByName(more)
        return saved(_mined(pairs, rules))
