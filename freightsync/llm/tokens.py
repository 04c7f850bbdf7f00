"""Token ids of many texts at once, for byte-level BPE vocabularies.

The split pattern of these vocabularies never joins a space to the word before
it, so a text is a row of words that can be encoded one by one.  Each task
encodes a word once, keeps its ids, and puts texts together from them with
numpy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from freightsync.llm.words import SPACES, Block, blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that surely begin a character other than white space.
SOLID = ~SPACES
SOLID[128:] = False
SOLID[0xC3:] = True
SOLID[[0xE1, 0xE2, 0xE3]] = False
MOST_WORDS = 200_000
#: The string that the vocabulary turns into one id wherever a text holds it.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256


def vocabulary_path() -> str:
    """The vocabulary used unless another is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def word_starts(block: Block) -> np.ndarray:
    """Places where the split pattern always ends one token and begins another."""
    data = block.data
    space = SPACES[data]
    solid = SOLID[data]
    full = block.offsets[:-1] < block.offsets[1:]
    before_solid = np.append(solid[1:], False)
    before_solid[block.offsets[1:][full] - 1] = False
    cut = space & before_solid
    cut[1:] |= space[1:] & ~space[:-1] & (data[:-1] < 128)
    cut[1:] |= (space & (data != 32) & before_solid)[:-1]
    cut[block.offsets[:-1][full]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes columns of texts; remembers the ids of the first MOST_WORDS words.

    `encode_words` gives the ids of words, or of runs of words, that it has not seen yet.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[Sequence[int]]]):
        self._encode_words = encode_words
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int64)
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words whose hashes are sorted and new."""
        ids = self._encode_words(words)
        place = np.arange(len(ids)) + len(self._starts) - 1
        ends = self._starts[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self._starts = np.concatenate([self._starts, ends])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._places = np.insert(self._places, at, place)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, and where each text's ids begin and end."""
        before = self._hashes, self._places, self._starts, self._ids
        starts = word_starts(block)
        ends = np.append(starts[1:], len(block.data))
        unique, first, which = np.unique(block.hash(starts, ends), return_index=True, return_inverse=True)
        near = np.minimum(np.searchsorted(self._hashes, unique), max(0, len(self._hashes) - 1))
        new = self._hashes[near] != unique if len(self._hashes) else np.ones(len(unique), bool)
        if new.any():
            data, at = block.data.tobytes(), first[new]
            self._learn(unique[new], [data[i:j].decode() for i, j in zip(starts[at], ends[at], strict=True)])
        place = self._places[np.searchsorted(self._hashes, unique)][which]
        begin, size = self._starts[place], self._starts[place + 1] - self._starts[place]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        if len(self._hashes) > MOST_WORDS:
            self._hashes, self._places, self._starts, self._ids = before
        return ids, upto[np.searchsorted(starts, block.offsets)]


def rank_encoder(ranks: dict[bytes, int]) -> Encoder:
    """An encoder that applies the merges of a rank file."""
    bpe = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda words: [bpe.encode_ordinary(word) for word in words])


_encoders: dict[str, Encoder] = {}


def encoder(name: str, make: Callable[[], Encoder]) -> Encoder:
    """The worker process's encoder of that name, built on first use."""
    if name not in _encoders:
        _encoders[name] = make()
    return _encoders[name]


def encode(column: pa.Array, of: Encoder) -> list[np.ndarray]:
    """The ids of each text (null: none); END_OF_TEXT parts a text and has an id of its own."""
    texts = pc.split_pattern(column.cast(pa.large_string()).fill_null(""), END_OF_TEXT)
    parts = []
    for block in blocks(texts.flatten()):
        ids, ends = of.encode(block)
        parts += np.split(ids, ends[1:-1])
    if len(parts) == len(texts):
        return parts
    out, at, mark = [], 0, np.array([END_OF_TEXT_ID], np.uint32)
    for n in pc.list_value_length(texts).to_pylist():
        out.append(np.concatenate([x for part in parts[at : at + n] for x in (mark, part)][1:]))
        at += n
    return out
