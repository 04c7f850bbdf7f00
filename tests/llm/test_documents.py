"""Operators on documents against plain versions of what they compute."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightsync.llm import decontaminate, language_model, near_duplicates, packing, quality, secrets
from freightsync.llm.tokens import encode, load_ranks, rank_encoder, vocabulary_path
from freightsync.scratch import Scratch

SCHEMA = "doc_id long, text string, _word string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeginorstu", k=rng.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: a group of near copies, exact copies, and odd rows."""
    base = prose(1, 200)
    rows = [(1, " ".join(base))]
    for k in range(2, 12):
        words = list(base)
        words[15 * k] = "changed"
        rows.append((k, " ".join(words)))
    rows += [(k, " ".join(prose(k, 60 + k))) for k in range(20, 30)]
    rows += [(30, rows[-1][1]), (30, rows[-1][1]), (None, "alone with no id"), (31, None), (32, ""), (33, " \n "), (34, "two words")]
    rows += [(35, "x" * 300_000), (36, "é" + " long text" * 40_000), (37, "ends\n\n"), (38, "a  b \n c")]
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA)


def shingles(text: str) -> set:
    words = [w.lower() for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {text or ""}


def test_groups_are_those_of_all_similar_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    parent = list(range(len(rows)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    sets = [shingles(t) for _, t in rows]
    for a, b in combinations(range(len(rows)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            parent[root(a)] = root(b)
    members = {}
    for k, (i, _) in enumerate(rows):
        members.setdefault(root(k), []).append(i)
    label = lambda ids: min((i for i in ids if i is not None), default=None)
    want = Counter((i, label(ids)) for ids in members.values() for i in ids)
    assert Counter(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(label(ids) for ids in members.values())


@pytest.mark.parametrize("deals", [near_duplicates.DEALS, ()])
def test_similar_texts_within_a_large_bucket_are_found(spark, monkeypatch, deals):
    """All texts share a passage, so most pairs lie between unrelated texts in their buckets.

    Links that no further deal brings together are found too.
    """
    monkeypatch.setattr(near_duplicates, "DEALS", deals)
    passage = prose(6, 300)
    rows = []
    for k in range(40):
        own = prose(100 + k, 100)
        rows += [(2 * k, " ".join(passage + own)), (2 * k + 1, " ".join([*passage, *own[:-1], "changed"]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    rules = near_duplicates.NearDuplicateRules(bands=4, band_size=1)
    found = {r.doc_id: r.cluster_id for r in near_duplicates.near_duplicate_groups(table, rules).collect()}
    assert found == {i: i // 2 * 2 for i in found}


def test_texts_with_a_common_origin_are_not_all_compared(spark, monkeypatch):
    """Each text changes other words of one origin; only the last is similar to another, the first."""
    origin, rng, rows = prose(7, 200), random.Random(8), []
    for node in range(80):
        words = list(origin)
        for k in rng.sample(range(5, 195, 8), 6):
            words[k] = f"changed{node}"
        rows.append((node, " ".join(words)))
    rows.append((80, rows[0][1] + " end"))
    sets = near_duplicates._window_sets(spark.createDataFrame(rows, "node long, text string"), near_duplicates.NearDuplicateRules())
    similar, compared = near_duplicates._similar, []

    def counted(pairs, *more):
        compared.append(pairs.count())
        return similar(pairs, *more)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    grouped = spark.createDataFrame([], "node long, component long")
    with Scratch() as scratch:
        links = near_duplicates._links_between_groups(sets, grouped, 0.8, scratch).collect()
    assert [tuple(x) for x in links] == [(0, 80)]
    assert sum(compared) < len(rows)


def test_repeated_lines_do_not_part_similar_texts(spark):
    rows = []
    for k in range(5):
        words = prose(200 + k, 200)
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words + words[-10:] * 60))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.cluster_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert found == {i: i // 2 * 2 for i in found}


def test_signatures_agree_with_probability_jaccard():
    rng = np.random.default_rng(3)
    gram = rng.integers(0, 2**63, 300).astype(np.uint64)
    weight = rng.integers(1, 5, 300)
    other = np.where(rng.random(300) < 0.3, weight + 2, weight)
    rows = np.repeat([0, 1], 300)
    signs = near_duplicates.signatures(rows, np.tile(gram, 2), np.concatenate([weight, other]), 2, 4000)
    exact = sum(1 / np.maximum(weight / x, other / y).sum() for x, y in zip(weight, other, strict=True))
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.04


def test_repetition_counts(spark):
    texts = ["a b c a b c x", "line one\nline one\n\nline two", None, "", "# $ <tag>", "w " * 60, " ".join(prose(5, 80)), "é ü\x0bß x"]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in quality.repetition_report(table).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row.kept == (row.doc_id == 6)
    assert [r.doc_id for r in quality.drop_repetitive(table).collect()] == [6]


def test_word_by_word_ids_are_those_of_the_whole_text():
    rng = random.Random(2)
    texts = ["".join(rng.choices(" \n\tab'9é  .日\r-s ", k=14)) for _ in range(3000)] + ["", "it's  they're\n\n ok "]
    whole = Tokenizer.from_file(vocabulary_path().replace(".tiktoken", ".json"))
    found = encode(pa.array(texts), rank_encoder(load_ranks(vocabulary_path())))
    assert [x.tolist() for x in found] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_packing_places_every_piece_once_without_gaps(docs):
    pieces = packing.pack(packing.token_pieces(docs, capacity=64), capacity=64).collect()
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        assert len(p.ids) == 4 * p.length
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.02 * sum(ends.values()) / 64 + 1
    assert sum(p.piece == 0 for p in pieces) == docs.count()
    assert all(p.length == 64 for p in pieces if p.piece)


def test_packing_an_empty_table(docs):
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_pieces_are_stored_with_one_python_worker_per_task(docs, monkeypatch, capsys):
    """A second worker beside the tokenizer's would take memory on every executor."""
    stored, save = [], packing.saved
    monkeypatch.setattr(packing, "saved", lambda df: stored.append(df) or save(df))
    packing.pack(packing.token_pieces(docs))
    capsys.readouterr()
    stored[0].explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_scores(spark):
    rows = [(k, " ".join(["The", "cat", "sat", *prose(k % 7, 5)])) for k in range(60)] + [(60, None), (61, "never seen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    training = F.col("doc_id") < 50
    tokens = {i: [w.lower() for w in WORD.findall(t or "")] + [""] for i, t in rows}
    seen = Counter(w for i in range(50) for w in tokens[i])
    n, v = seen.total(), len(seen)
    scored = {r.doc_id: r for r in language_model.score_texts(table, training).collect()}
    for i, words in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert scored[i].base_score == pytest.approx(base)
        assert (scored[i].n_tokens, scored[i].n_known) == (len(words), sum(w in seen for w in words))
        assert (scored[i].train_tokens, scored[i].held_out) == (n, i >= 50)
    assert all(scored[i].score > scored[i].base_score for i in range(50, 60))
    parts = {r.doc_id: r.score for r in language_model.score_texts(table, training, most_bytes=100).collect()}
    assert parts == pytest.approx({i: r.score for i, r in scored.items()})


def test_pairs_seen_once_count(spark):
    table = spark.createDataFrame([(1, "red fox"), (2, "red fox"), (3, "blue fox runs"), (4, "blue fox")], "doc_id long, text string")
    scored = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") < 4, weight=2.0).collect()}
    # Of 10 tokens, 3 are ends and fox, 2 red, 1 blue and runs; each probability is (pair + 2 share) / (context + 2).
    share = lambda count: (count + 0.1) / (10 + 0.1 * 6)
    terms = [(1, 1, 3), (1, 3, 1), (2, 3, 3)]
    assert scored[4].score == pytest.approx(sum(math.log10((p + 2 * share(c)) / (m + 2)) for p, c, m in terms))


def test_counts_of_a_loaded_model_take_few_bytes(spark):
    arrays = [np.arange(3, dtype=np.uint64), np.array([1, 2, 200]), np.zeros(1, np.uint64), np.arange(3, dtype=np.uint32), np.ones(3)]
    kind = "part long, tokens binary, counts binary, filter binary, contexts binary, masses binary"
    model = language_model._load(spark.createDataFrame([(0, *(bytearray(a.tobytes()) for a in arrays))], kind), 0, 0, 1)
    assert model.counts.tolist() == [1, 2, 200] and model.counts.nbytes == 3
    assert model.contexts.tolist() == [0, 1, 2] and model.contexts.nbytes == 12


def test_filter_returns_quantised_counts():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    levels = np.arange(20_000) % 9
    bits = language_model.build_filter(keys, levels)
    none = np.zeros(0, np.uint64)
    model = language_model.Model(0, 2**64 - 1, none, none, none, none, bits, none, np.array([0, len(bits)]))
    found = model.levels(keys)
    assert (found >= levels).all()
    assert (found > levels).mean() < 0.01


def test_benchmark_items_with_other_values(spark):
    # Invented questions and documents.
    items = spark.createDataFrame(
        [
            (1, "At the market, we saw Anna buy 12 apples for 3 euros each, then Anna gave 5 of the apples to a friend from school."),
            (2, None),
            (3, "too short"),
        ],
        "item_id long, text string",
    )
    filler = " ".join(prose(3, 30))
    texts = {
        1: "At the market, we saw Anna buy 12 apples for 3 euros each, then Anna gave 5 of the apples to a friend from school.",
        2: f"{filler} at the market, we saw Peter buy 40 apples for 7 euros each, then Peter gave 9 of the apples to a friend from school. {filler}",
        3: "At the market, we saw Anna buy",
        4: filler,
        5: None,
        6: "1 2 3 4 5 6 7 8 9 10 11 12",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, item_id string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontaminate.contained_items(docs, items).collect()}
    assert found == {(1, 1): False, (2, 1): True}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]


def test_benchmark_items_are_judged_by_place(spark):
    # Invented questions and documents.
    item = "A train travels 60 miles in 2 hours and then travels 80 miles in 3 hours. It then travels 50 miles in 1 hours and stops."
    other = item.replace("60", "75").replace("80", "95").replace("50", "35")
    texts = {1: item, 2: f"{other} {' '.join(prose(8, 40))} {item}", 3: other, 4: " ".join(prose(9, 40))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.coverage, r.changed) for r in decontaminate.contained_items(docs, items).collect()}
    assert found == {1: (1.0, False), 2: (1.0, False), 3: (1.0, True)}


def test_benchmark_items_in_any_case_and_of_any_length(spark):
    # Invented questions and documents.
    items = {
        1: "Maria had 12 apples and gave Tom 5 of them before they went home.",
        2: "The Lord Of The Northern Isles",
        3: "Who painted\tit?",
        4: " \n",
        5: "12 13 14 15 16 17",
    }
    filler = " ".join(prose(5, 30))
    texts = {
        1: f"{filler} {items[1].lower()} {filler}",
        2: f"{filler} {items[1].upper()}",
        3: f"{filler} {items[1].replace('Maria', 'Ines').replace('Tom', 'Jan').replace('12', '31')}",
        4: f"{filler} maria had 70 apples and gave tom 6 of them before they went home.",
        5: f"{filler} the lord of the northern isles {filler}",
        6: f"{filler} The Duke Of The Southern Hills {filler}",
        7: f"{filler}\n WHO painted it? \n{filler}",
        8: "who\npainted\nit?",
        9: f"{filler} who painted it? {filler}",
        10: "12 13 14 15 16 17",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontaminate.contained_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found.collect()) == [
        (1, 1, False), (2, 1, False), (3, 1, True), (4, 1, True), (5, 2, False), (7, 3, False), (8, 3, False)
    ]


def test_benchmark_leaks_by_brute_force(spark):
    # Copies of invented items with some words lost, against a comparison of all windows.
    rng = random.Random(11)
    items = {i: " ".join(prose(50 + i, 25)) for i in range(6)}
    texts = {}
    for i in range(40):
        copied = items[i % 6].split()
        for _ in range(rng.randrange(3)):
            del copied[rng.randrange(len(copied))]
        texts[i] = " ".join([*prose(200 + i, rng.randrange(20)), *copied, *prose(300 + i, rng.randrange(20))])
    windows = lambda text: {tuple(text.lower().split()[k : k + 5]) for k in range(len(text.split()) - 4)}
    expected = {
        (d, i) for d, t in texts.items() for i, q in items.items() if len(windows(t) & windows(q)) >= 0.8 * len(windows(q))
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontaminate.contained_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 0 < len(expected) < 40


def test_secrets(spark):
    rng = random.Random(4)
    # Made up for the test; none of these opens anything.
    blob = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=48))
    digits = "".join(rng.choices("0123456789abcdef", k=40))
    texts = {
        1: f"é my Password: 'hunter22' and AKIA{'Q7' * 8} then",
        2: f"{digits} token=abc",
        3: f"send {blob} now",
        4: "plain words with averyveryverylongwordindeed2 and 2021/2021/2021/2021/aaaa",
        5: None,
        6: "",
        7: f'secret="{digits}" ' * 3,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in secrets.with_secrets(docs).collect()}
    cut = lambda i: [(secrets.KINDS[s["rank"]], texts[i][s["start"] : s["stop"]]) for s in found[i]]
    assert cut(1) == [("assign", "Password: 'hunter22"), ("access", "AKIA" + "Q7" * 8)]
    assert cut(2) == [("hex", digits)]
    assert cut(3) == [("random", blob)]
    assert found[4] == found[5] == found[6] == []
    assert len(found[7]) == 6
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] == "é my <secret>' and <secret> then"
    assert clean[7] == '<secret>" ' * 3
    assert (clean[4], clean[5], clean[6]) == (texts[4], None, "")


@pytest.mark.parametrize("columns", ["doc_id long, text string"])
def test_empty_tables(spark, columns):
    none = spark.createDataFrame([], columns)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert quality.repetition_report(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert decontaminate.contained_items(none, items).count() == 0
    assert secrets.with_secrets(none).count() == 0


@pytest.mark.parametrize("alphabet", ["0123456789abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyz234567", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
def test_random_keys_of_one_case_are_found(spark, alphabet):
    """Keys made up for the test, of lengths that the battery once took for uneven base 64."""
    rng = random.Random(len(alphabet))
    rows = [(k, " ".join([*prose(k, 30), "".join(rng.choices(alphabet, k=40 + 24 * (k % 3)))])) for k in range(300)]
    found = secrets.with_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("size(secrets) = 1").count() >= 290


def test_scores_do_not_depend_on_the_number_of_passes(spark):
    rows = [(k, " ".join(prose(k % 9, 40))) for k in range(80)] + [(90, None), (91, "unseen words only")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    once, often = (
        {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") % 5 != 0, most_bytes=most).collect()}
        for most in (1 << 30, 1)
    )
    assert len(once) == len(often) == len(rows)
    for k, row in once.items():
        assert tuple(often[k]) == pytest.approx(tuple(row))
