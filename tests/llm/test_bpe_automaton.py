"""The token automaton gives the ids of the tokenizers library, and its labels the texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from freightsync.llm import bpe_automaton as bpe
from freightsync.llm.tokens import encode


@pytest.fixture(scope="module")
def automaton():
    return bpe.compile_merges(*bpe.load_vocabulary(bpe.default_vocabulary()))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def odd_texts() -> list[str]:
    """Invented strings of awkward pieces."""
    rng = random.Random(5)
    pieces = [*" \n\t\x1c\x85ab'9é.日\r-s", "the", "ing", "aaaa", "'ll", " ", "𐍈", "<|endoftext|>", "  ", "----", "2024"]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 16))) for _ in range(4000)]


def test_ids_of_odd_texts(automaton, library):
    texts = [*odd_texts(), "z" * 3000, "ab" * 700, "-" * 500, "word " * 5000]
    found = encode(pa.array(texts), bpe.word_encoder(automaton))
    for text, ids, expected in zip(texts, found, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert ids.tolist() == expected.ids, text


def test_every_token_is_one_arc(automaton):
    tokens, _ = bpe.load_vocabulary(bpe.default_vocabulary())
    assert [x.tolist() for x in automaton.encode(tokens)] == [[k] for k in range(len(tokens))]


def test_only_sequences_that_the_merges_produce_are_paths():
    """On a small alphabet, compared with merging by hand."""
    tokens = [b"a", b"b", b"aa", b"ab", b"aab", b"ba"]
    merges = [(0, 0, 2), (0, 1, 3), (2, 1, 4), (1, 0, 5)]
    machine = bpe.compile_merges(tokens, merges)

    def merged(word: bytes) -> list[int]:
        ids = [tokens.index(bytes([b])) for b in word]
        for left, right, new in merges:
            k = 0
            while k < len(ids) - 1:
                if ids[k : k + 2] == [left, right]:
                    ids[k : k + 2] = [new]
                k += 1
        return ids

    words = [bytes(b"ab"[n >> k & 1] for k in range(size)) for size in range(1, 10) for n in range(1 << size)]
    assert [x.tolist() for x in machine.encode(words)] == [merged(w) for w in words]


def test_round_trip_of_a_table(spark, library):
    texts = [None, "", "one <|endoftext|> two", "é" * 200_000, "same", "same", " \n ", *odd_texts()[:50]]
    docs = spark.createDataFrame([(k if k else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe.decode_texts(bpe.encode_texts(docs)).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in rows) == [(k, t or "") for k, t in enumerate(texts)]
    for r in rows:
        assert r.ids == library.encode(r.text, add_special_tokens=False).ids
    assert bpe.decode_texts(bpe.encode_texts(docs.limit(0))).count() == 0


def test_decoding_broken_and_missing_ids(spark, library):
    encoded = spark.createDataFrame([(1, [1587, 120]), (2, None), (3, [50256])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in bpe.decode_texts(encoded).collect()}
    assert found == {1: library.decode([1587, 120], skip_special_tokens=False), 2: "", 3: "<|endoftext|>"}


def test_labels_of_no_ids():
    assert bpe.Labels.of([b"x", b""]).write(np.zeros(0, np.int64)) == b""
