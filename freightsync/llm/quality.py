"""Quality rules: how much of a text repeats itself.

Rolling hashes of several n-gram lengths mark the characters that lie in
n-grams, or whole lines, seen earlier in the same text.  A text whose repeated
share is too large for any length is rejected, as are texts too short to judge
and texts made mostly of repeated three-word windows.

Null and empty texts have no words and fail the length rule.  Each input row
is judged by itself, so repeated rows, null ids and further columns of any name
make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.llm.words import Block, blocks, same, small_batches, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NEW_LINE = 10


@dataclass(frozen=True)
class QualityRules:
    """Thresholds; shares are of the characters in words."""

    min_words: int = 50
    max_repeat_words: float = 0.5
    max_line_share: float = 0.3
    #: n-gram length -> largest share of characters in n-grams seen before.  A
    #: short text may repeat one of its lines once, so these stay above a fifth.
    max_ngram_share: dict[int, float] = field(default_factory=lambda: {5: 0.30, 7: 0.28, 10: 0.25})


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _covered(block: Block, starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which words lie in the windows of `length` words that begin at starts."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(block: Block, rules: QualityRules) -> dict[str, np.ndarray]:
    """Counts, repeated shares and verdicts of the texts in one block."""
    starts, ends, rows = block.words
    hashes = block.hash(starts, ends)
    total = lambda of, weights=None: np.bincount(of, weights, block.rows).astype(np.int64)
    letters = block.in_word & ((block.data & 0xC0) != 0x80)
    upto = np.append(np.int32(0), np.cumsum(letters, dtype=np.int32))
    chars = upto[ends] - upto[starts]
    out = {"n_words": total(rows), "word_chars": total(rows, chars), "n_symbols": block.per_row(SYMBOLS[block.data])}

    breaks = np.flatnonzero(block.data == NEW_LINE)
    line_starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts, len(block.data))[1:]
    line_ends -= (line_ends > line_starts) & (block.data[line_ends - 1] == NEW_LINE)
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_rows = np.searchsorted(block.offsets, line_starts, "right") - 1
    first, _ = same(line_rows, block.hash(line_starts, line_ends))
    again = first != np.arange(len(first))
    out["n_dup_lines"] = total(line_rows[again])
    base = np.maximum(out["word_chars"], 1)
    line_share = total(line_rows[again], (upto[line_ends] - upto[line_starts])[again]) / base

    grams, at = windows(hashes, rows, 3)
    _, count = same(rows[at], grams)
    out["n_repeat_words"] = total(rows[_covered(block, at[count > 1], 3, len(rows))])
    out["base_failed"] = (out["n_words"] < rules.min_words) | (
        out["n_repeat_words"] > rules.max_repeat_words * out["n_words"]
    )

    good = line_share <= rules.max_line_share
    out["dup_line_share"] = line_share
    for n, most in rules.max_ngram_share.items():
        grams, at = windows(hashes, rows, n)
        first, _ = same(rows[at], grams)
        words = _covered(block, at[first != np.arange(len(first))], n, len(rows))
        share = total(rows[words], chars[words]) / base
        out[f"dup_{n}gram_share"] = share
        good &= share <= most
    out["kept"] = good & ~out["base_failed"]
    return out


def _measured(column: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    parts = [measure(block, rules) for block in blocks(column)]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else {}


def repetition_report(
    docs: DataFrame, rules: QualityRules | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, counts, repeated shares and the verdict `kept`."""
    rules = rules or QualityRules()
    shares = ["dup_line_share", *(f"dup_{n}gram_share" for n in rules.max_ngram_share)]
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = ", ".join(
        [
            f"doc_id {source.schema['doc_id'].dataType.simpleString()}",
            *(f"{name} bigint" for name in COUNTS),
            "base_failed boolean, kept boolean",
            *(f"{name} double" for name in shares),
        ]
    )
    names = [*COUNTS, "base_failed", "kept", *shares]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := _measured(batch["text"], rules):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(found[name]) for name in names)], ["doc_id", *names]
                )

    return source.mapInArrow(report, schema)


def drop_repetitive(docs: DataFrame, rules: QualityRules | None = None, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns, without a shuffle."""
    rules = rules or QualityRules()
    at = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if found := _measured(batch.column(at), rules):
                yield batch.filter(pa.array(found["kept"]))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and verdicts of every text in `documents`."""
    return repetition_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
