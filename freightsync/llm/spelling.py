"""Group the spelling variants of a corpus's words by pivotal grams.

Words that occur often enough are near if one inserted, deleted or replaced
character parts them.  A rare word beside a much more frequent near word is a variant
of it; following variants to their end gives each word's root.

Near words are found without comparing all pairs.  The pairs of adjacent characters
(grams) of all words are ordered by how many words have them.  Each word is indexed by
its rarest grams, its prefix, and searched by two of them that do not overlap, its
pivots, which dynamic programming chooses for least frequency.  One edit leaves
one of the pivots intact, and for one word of any near pair that pivot lies in the prefix
of the other.  Everything on one side of an intact pivot is intact too, so the two words
must agree in length and in all characters up to the pivot, or in all from the pivot
on.  These parts are the keys of the search, which makes them far more selective than the
gram itself.  Candidates are verified by their edit distance.

Words are rows of a table, one for each occurrence.  Null words are left out; an empty
table and further columns of any name are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightsync.scratch import Scratch, saved

#: A run of Latin letters, after A-Z has been put in lower case.
LETTERS = "[a-zÀ-ÿ]+"


@dataclass(frozen=True)
class SpellingRules:
    """A variant's form is at least `ratio` times as frequent."""

    min_length: int = 6
    min_count: int = 5
    ratio: int = 5


def text_words(text: Column) -> Column:
    """The runs of Latin letters in a text, with A-Z in lower case; none for a null text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"({LETTERS})"), F.lit(1))


def cheapest_disjoint(places: list[int], costs: list[int], number: int = 2, width: int = 2) -> list[int]:
    """The places, ascending, of `number` grams that do not overlap and cost least together."""
    order = sorted(range(len(places)), key=places.__getitem__)
    # chosen[k]: the cheapest choices of k grams so far, one for each place where such a choice may end.
    chosen: list[list[tuple[int, list[int]]]] = [[(0, [])], *([] for _ in range(number))]
    for i in order:
        for k in range(number, 0, -1):
            before = [c for c in chosen[k - 1] if not c[1] or c[1][-1] + width <= places[i]]
            if before:
                cost, taken = min(before)
                chosen[k].append((cost + costs[i], [*taken, places[i]]))
    return min(chosen[number])[1]


def _keys(grams: DataFrame) -> DataFrame:
    """Search keys of every word's pivots and index keys of its prefix.

    `grams` has a word and its grams as (frequency, gram, place), the rarest first.
    """

    def parts(word: str, place: int, length: int) -> tuple[str, str]:
        return f"{length}<{word[: place + 2]}", f"{length}>{word[place:]}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, keys, searches = [], [], []
            for word, found in zip(batch["word"].to_pylist(), batch["grams"].to_pylist(), strict=True):
                last = found[min(2, len(found) - 1)]
                prefix = [g for g in found if (g["n"], g["gram"]) <= (last["n"], last["gram"])]
                indexed = [key for g in prefix for key in parts(word, g["place"], len(word))]
                pivots = cheapest_disjoint([g["place"] for g in prefix], [g["n"] for g in prefix])
                sought = [
                    key for place in pivots for step in (-1, 0, 1) for key in parts(word, place, len(word) + step)
                ]
                words += [word] * (len(indexed) + len(sought))
                keys += indexed + sought
                searches += [False] * len(indexed) + [True] * len(sought)
            columns = [pa.array(words, pa.string()), pa.array(keys, pa.string()), pa.array(searches, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "key", "search"])

    return grams.select("word", "grams").mapInArrow(run, "word string, key string, search boolean")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs (word, near) of distinct words of four or more characters, in both directions."""
    place = F.explode(F.sequence(F.lit(0), F.length("word") - 2)).alias("place")
    grams = words.select("word", place).withColumn("gram", F.expr("substring(word, place + 1, 2)"))
    frequency = grams.groupBy("gram").agg(F.count("*").alias("n"))
    ranked = grams.join(frequency, "gram").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("n", "gram", "place"))).alias("grams"))
    keys = scratch.save(_keys(ranked))
    index = keys.filter(~F.col("search")).select("key", F.col("word").alias("other"))
    pairs = (
        keys.filter("search")
        .join(index, "key")
        .filter("word <> other")
        .select(F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b"))
        .distinct()
        .filter(F.levenshtein("a", "b", 1) == 1)
    )
    pairs = scratch.save(pairs)
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"))
    )


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) from (word, form): each round doubles the steps that a word has gone up."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        up = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = scratch.save(links.join(up, "root", "left").select("word", "root", "next"))
        if not jumped.filter("next is not null").limit(1).count():
            return jumped.select("word", "root")
        links = jumped.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, rules: SpellingRules | None = None, word_col: str = "word") -> DataFrame:
    """Every frequent word with its form and root, its count n, n_near (near words) and the form's count."""
    rules = rules or SpellingRules()
    if rules.min_length < 4:
        raise ValueError("two disjoint pairs of characters need words of four or more")
    with Scratch() as scratch:
        counted = scratch.save(
            words.select(F.col(word_col).alias("word"))
            .filter(F.length("word") >= rules.min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= rules.min_count)
        )
        near = near_words(counted, scratch).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        nearest = near.groupBy("word").agg(
            F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top")
        )
        is_form = -F.col("top.less") >= rules.ratio * F.col("n")
        placed = scratch.save(
            counted.join(nearest, "word", "left").select(
                "word",
                F.when(is_form, F.col("top.near")).alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                F.when(is_form, -F.col("top.less")).alias("form_n"),
            )
        )
        roots = _roots(placed.filter("form is not null"), scratch)
        return saved(
            placed.join(roots, "word", "left").select(
                "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
            )
        )
