"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from freightsync.llm.spelling import SpellingRules, cheapest_disjoint, spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def plain(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def invented_counts() -> dict[str, int]:
    """Words of few letters, so that grams repeat, and copies of them with one or two edits."""
    rng = random.Random(8)
    words = {"".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(150)}
    for word in sorted(words):
        for _ in range(3):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ß", word[at] * 2]) + word[at + 1 :]
            words.add(word)
    words |= {"aaaaaa", "aaaaaaa", "aaaaab", "ababab", "bababa", "abababa"}
    return {w: 5 ** rng.randint(0, 4) + rng.randint(0, 1) for w in sorted(words)}


@pytest.mark.parametrize("rules", [SpellingRules(), SpellingRules(min_length=4, min_count=1, ratio=2)])
def test_variants_are_those_of_all_pairs(spark, rules):
    counts = invented_counts()
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, key string")
    words = rows.withColumn("other", F.explode(F.sequence(F.lit(1), "n"))).unionByName(
        spark.createDataFrame([(None, 1, "x", 1)] * 9, "word string, n int, key string, other int")
    )
    kept = {w: n for w, n in counts.items() if len(w) >= rules.min_length and n >= rules.min_count}
    found = spelling_variants(words, rules).collect()
    assert len(found) == len(kept) > 100
    assert {tuple(r) for r in found} == plain(kept, rules.ratio)
    assert any(r.root != r.form for r in found if r.form)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Don't STOPÉté x9y Ж", "long " * 50_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.words for r in docs.select(text_words(F.col("text")).alias("words")).collect()]
    assert found[:3] == [None, [], ["don", "t", "stopÉté", "x", "y"]]
    assert Counter(found[3]) == {"long": 50_000}


def test_pivots_cost_least():
    assert cheapest_disjoint([3, 4, 5], [1, 1, 9]) == [3, 5]
    assert cheapest_disjoint([7, 0, 5, 2], [1, 8, 2, 3]) == [5, 7]
    assert cheapest_disjoint([0, 1, 2], [5, 1, 5]) == [0, 2]
