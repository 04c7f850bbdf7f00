"""Byte-level BPE as an automaton over tokens: encode by its transitions, decode by its labels.

The arcs of the automaton are labelled with tokens, and its paths are exactly the
token sequences that BPE produces.  It begins with one state and an arc for every
byte.  Each merge, in order of rank, then changes it by one small step: the right
half may no longer follow the left half, for which the state after the left half is
split off where other tokens share it, and a new arc, the merged token, runs along
where both halves ran.  All arcs of one token lead to the same state, so the automaton
is two tables: the state after each token, and which arcs are closed in a state.

A word has exactly one path from its beginning to its end.  Words are encoded
side by side, one position after the other: every token that fits there is an arc,
and those that are open in the state reached so far go on.  Decoding writes
down the labels of the arcs.

The table has some 15,000 states for 50,000 merges and takes about 20 megabytes,
whatever the texts.  Null texts are empty; repeated rows, null ids, empty tables and
further columns of any name are allowed.  The string <|endoftext|> is one token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from freightsync.llm.tokens import END_OF_TEXT, Encoder, encode, encoder, vocabulary_path
from freightsync.llm.words import Block, small_batches


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others for the remaining bytes in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def joined(items: list[bytes]) -> Block:
    """Byte strings as the rows of a block."""
    ends = np.cumsum(np.fromiter(map(len, items), np.int64, len(items)))
    return Block(np.frombuffer(b"".join(items), np.uint8), np.concatenate([[0], ends]))


@dataclass(frozen=True)
class Labels:
    """Byte strings by number, written one after the other."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(items: list[bytes]) -> Labels:
        block = joined(items)
        return Labels(block.data, block.offsets)

    def write(self, ids: np.ndarray) -> bytes:
        """The strings of all ids in a row."""
        begin = self.offsets[ids]
        size = self.offsets[ids + 1] - begin
        upto = np.cumsum(size)
        return self.data[np.repeat(begin - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)].tobytes()


@dataclass(frozen=True)
class Automaton:
    """`closed` has a row for each kind of token and a bit for each state; state 0 begins a word."""

    state: np.ndarray
    kind: np.ndarray
    closed: np.ndarray
    prefixes: np.ndarray
    complete: np.ndarray

    def is_open(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        return self.closed[self.kind[token], state >> 3] >> (7 - (state & 7)).astype(np.uint8) & 1 == 0

    def _arcs(self, words: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and token of every place in the words where a token fits."""
        start = np.arange(len(words.data))
        last = np.repeat(words.offsets[1:], np.diff(words.offsets))
        end, found = start + 1, []
        while len(start):
            hashes = words.hash(start, end)
            at = np.minimum(np.searchsorted(self.prefixes, hashes), len(self.prefixes) - 1)
            fits = self.prefixes[at] == hashes
            token = self.complete[at]
            whole = fits & (token >= 0)
            found.append((start[whole], end[whole], token[whole]))
            longer = fits & (end < last)
            start, end, last = start[longer], end[longer] + 1, last[longer]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (start, end, start)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """The tokens of each word."""
        block = joined(words)
        size = np.diff(block.offsets)
        row = np.repeat(np.arange(len(words)), size)
        start, end, token = self._arcs(block)
        # Each word has a place before every byte and one after its last.
        first = block.offsets[:-1] + np.arange(len(words))
        step = start - block.offsets[row[start]]
        order = np.argsort(step, kind="stable")
        start, end, token = start[order] + row[start[order]], end[order] + row[start[order]], token[order]
        state = np.full(len(block.data) + len(words), -1)
        state[first] = 0
        reached, back = np.full(len(state), -1), np.full(len(state), -1)
        edges = np.searchsorted(step[order], np.arange(size.max(initial=0) + 1))
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            s, e, t = start[low:high], end[low:high], token[low:high]
            goes = self.is_open(state[s], t) & (state[s] >= 0)
            s, e, t = s[goes], e[goes], t[goes]
            reached[e], back[e], state[e] = t, s, self.state[t]
        used = np.zeros(len(state), bool)
        at = (first + size)[size > 0]
        while len(at):
            used[at] = True
            at = back[at]
            at = at[reached[at] >= 0]
        places = np.flatnonzero(used)
        return np.split(reached[places].astype(np.uint32), np.searchsorted(places, first[1:]))


def compile_merges(tokens: list[bytes], merges: list[tuple[int, int, int]]) -> Automaton:
    """Apply (left, right, merged) one after the other to the automaton of single bytes."""
    state = np.zeros(len(tokens), np.int64)
    shared = np.zeros(len(merges) + 1, np.int64)
    shared[0] = len(tokens)  # the beginning of a word keeps state 0 for itself
    # Eight tokens share a row, with a byte for each state.
    closed = np.zeros((len(tokens) // 8 + 1, 1024), np.uint8)
    states = 1
    for left, right, merged in merges:
        old = state[left]
        state[merged] = state[right]
        shared[state[right]] += 1
        if shared[old] > 1:
            shared[old] -= 1
            state[left], shared[states] = states, 1
            if states == closed.shape[1]:
                closed = np.pad(closed, ((0, 0), (0, states)))
            closed[:, states] = closed[:, old]
            states += 1
        closed[right >> 3, state[left]] |= 1 << (right & 7)
        closed[merged >> 3, :states] |= (closed[left >> 3, :states] >> (left & 7) & 1) << (merged & 7)
    kinds: dict[bytes, int] = {}
    kind = [kinds.setdefault(np.packbits(closed[t >> 3] >> (t & 7) & 1).tobytes(), len(kinds)) for t in range(len(tokens))]
    table = np.frombuffer(b"".join(kinds), np.uint8).reshape(len(kinds), -1)
    return Automaton(state, np.array(kind), table, *_prefixes(tokens))


def _prefixes(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all beginnings of tokens, and the token that each is, or -1."""
    block = joined(tokens)
    size = np.diff(block.offsets)
    hashes, complete = [], []
    for k in range(1, int(size.max()) + 1):
        long = np.flatnonzero(size >= k)
        hashes.append(block.hash(block.offsets[long], block.offsets[long] + k))
        complete.append(np.where(size[long] == k, long, -1))
    hashes, complete = np.concatenate(hashes), np.concatenate(complete)
    order = np.lexsort((-complete, hashes))
    unique, first = np.unique(hashes[order], return_index=True)
    return unique, complete[order][first]


def load_vocabulary(path: str) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    """The tokens and the merges (left, right, merged) of a byte-level vocabulary in the JSON format of tokenizers."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte, vocabulary = byte_values(), model["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for text, number in vocabulary.items():
        tokens[number] = bytes(byte[c] for c in text)
    return tokens, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]


def word_encoder(automaton: Automaton) -> Encoder:
    """An encoder of texts that splits them into words as the vocabulary asks."""
    split = ByteLevel(add_prefix_space=False, use_regex=True)

    def encode_words(texts: list[str]) -> list[np.ndarray]:
        found = [[text[i:j].encode() for _, (i, j) in split.pre_tokenize_str(text)] for text in texts]
        ids = automaton.encode([word for words in found for word in words])
        ends = np.cumsum([0, *map(len, found)])
        return [ids[i] if j == i + 1 else np.concatenate(ids[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]

    return Encoder(encode_words)


def encode_texts(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id and ids (array of int) of every text."""
    path = vocabulary or default_vocabulary()
    shared = docs.sparkSession.sparkContext.broadcast(compile_merges(*load_vocabulary(path)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(f"automaton {path}", lambda: word_encoder(shared.value))
        for batch in small_batches(batches):
            ids = encode(batch["text"], words)
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            values = pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add the text of the ids to (doc_id, ids); null ids give an empty text, broken characters U+FFFD."""
    tokens, _ = load_vocabulary(vocabulary or default_vocabulary())
    shared = encoded.sparkSession.sparkContext.broadcast(Labels.of([*tokens, END_OF_TEXT.encode()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (np.asarray(x.values if x.is_valid else [], np.int64) for x in batch["ids"])
            texts = [shared.value.write(x).decode(errors="replace") for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def default_vocabulary() -> str:
    """The JSON file beside the rank file of the same vocabulary."""
    return vocabulary_path().replace(".tiktoken", ".json")


def document_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text of `documents`, decode it again, and return digests of both."""
    coded = decode_texts(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
