"""Find documents that contain benchmark items, also with other numbers or names.

Numbers, units and names become typed placeholders, so a question with changed
values keeps its template.  Windows of five template words are matched with
those of the benchmark by a hash join.  A document contains an item if at least
0.8 of the item's windows occur in one place of it and the values in the
placeholders fit together there: an item's value always stands for the same value
of the document.

Names are told by their capital, so each window is also compared with its names as
written and without regard to case: a copy in capitals or small letters is found too.
Windows of placeholders alone say nothing and are left out, unless the item has no
others; then its names must be the same.  Items of numbers alone are never found.

An item of fewer than five words is too common a phrase to look for within sentences.
It is found where it fills a line of the document, or all of it, in any case.

Null texts are empty; empty items are never found.  Null ids, repeated rows, empty
tables and further columns of any name are allowed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightsync.llm.native import SPACE, free_name, text_key, text_of
from freightsync.scratch import saved

WORDS = 5
SIMILARITY = 0.8
#: A broadcast of this many benchmark windows takes some 100 MB; more are joined by a shuffle.
MOST_BROADCAST_WINDOWS = 1_000_000

NUMBER = r"\d+(?:[.,:/]\d+)*"
#: Measures and currencies that follow a number.
UNITS = (
    "mm|cm|km|m|mi|miles?|feet|ft|inch(?:es)?|mg|kg|g|lbs?|oz|tons?|ml|l|litres?|liters?|"
    "ms|s|secs?|seconds?|mins?|minutes?|h|hours?|days?|weeks?|months?|years?|km/h|mph|°C|°F|%|€|£|\\$|"
    "cents?|dollars?|euros?|pounds?"
)
#: A capitalised word; the first of a sentence may be a name as well.
NAME = r"\p{Lu}(?<![\p{L}\p{N}].)[\p{Ll}']+"


def measured(text: Column) -> Column:
    """The text with numbers and units replaced; it keeps its words' places."""
    text = F.regexp_replace(text, NUMBER, "<number>")
    return F.regexp_replace(text, rf"(<number> ?)(?i:{UNITS})(?![\p{{L}}\p{{N}}])", "$1<unit>")


def template_windows(table: DataFrame, *keys: str) -> DataFrame:
    """A row per window of `text`: the keys, its place `at`, and all words as templates, with names, and as written."""
    trimmed = table.select(*keys, F.regexp_replace("text", rf"^{SPACE}", "").alias("_text"))
    replaced = trimmed.select("*", measured(F.col("_text")).alias("_measured"))
    words = replaced.select(
        *keys,
        F.split(F.lower(F.regexp_replace("_measured", NAME, "<name>")), SPACE).alias("_form"),
        F.split(F.lower("_measured"), SPACE).alias("_named"),
        F.split("_text", SPACE).alias("_word"),
    )
    # No filter on the number of words: it would be moved below the templates and compute them twice.
    last = F.size("_form") - WORDS
    return words.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))


def _in_window(words: str) -> list[Column]:
    return [F.get(words, F.col("at") + k) for k in range(WORDS)]


def _hash(words: str) -> Column:
    return F.xxhash64(*_in_window(words))


def _is_slot(form: Column) -> Column:
    return form.contains("<") & form.rlike("<(number|name|unit)>")


def _telling(words: str) -> Column:
    """Whether a window has a word besides placeholders; trailing white space is no word."""
    form = _in_window(words)
    return ~reduce(and_, map(_is_slot, form)) & (form[-1] != "")


def _slots() -> Column:
    """The values in a window's placeholders, null for other words; null for windows without any."""
    slot = [_is_slot(f) for f in _in_window("_form")]
    values = (F.when(s, F.lower(word)) for s, word in zip(slot, _in_window("_word"), strict=True))
    return F.when(reduce(or_, slot), F.array(*values))


def _item_windows(questions: DataFrame) -> DataFrame:
    """The windows that an item is found by, a row for each hash."""
    windows = template_windows(questions, "item_id").filter(_telling("_named")).withColumn("telling", _telling("_form"))
    any_telling = F.max("telling").over(Window.partitionBy("item_id"))
    windows = windows.withColumn("any_telling", any_telling).filter(F.col("telling") | ~F.col("any_telling"))
    hashes = F.when(F.col("telling"), F.array_distinct(F.array(_hash("_form"), _hash("_named")))).otherwise(F.array(_hash("_named")))
    return windows.select("item_id", F.col("at").alias("item_at"), _slots().alias("item_slots"), F.explode(hashes).alias("hash"))


def _short_phrases(texts: DataFrame, *keys: str) -> DataFrame:
    """The keys and `phrase`, the text's words in small letters, of texts of one to four words."""
    phrases = texts.select(*keys, F.lower(F.trim(F.regexp_replace("text", SPACE, " "))).alias("phrase"))
    return phrases.filter((F.col("phrase") != "") & (F.size(F.split("phrase", " ", WORDS)) < WORDS))


def _places() -> Column:
    """The places of the document that a match counts for.

    Matches of a word-for-word copy all have the same shift between document and item.
    Words put in or left out change it on the way, so shifts are also taken together
    if they differ by up to four words, or by up to the item's length; ranges overlap by
    half, so that one of them holds them all.
    """
    shift = F.col("at") - F.col("item_at")
    ranges = [shift]
    for most in (F.lit(4), F.col("item_length")):
        ranges += [F.floor(shift / (2 * most)), F.floor((shift + most) / (2 * most))]
    return F.array(*(F.struct(F.lit(k).alias("kind"), r.cast("long").alias("range")) for k, r in enumerate(ranges)))


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per document and benchmark item in it.

    doc_id and text_key name the document; coverage is the share of the item's
    windows that it has in one place, and `changed` tells whether any value differs
    there.  Of several places, the one with most windows counts, unchanged ones first.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"), text_of(text_col).alias("text"))
    questions = items.select(F.col(item_col).alias("item_id"), text_of("text").alias("text"))
    questions = questions.distinct()
    wanted = _item_windows(questions)
    sizes = wanted.groupBy("item_id").agg(
        F.count_distinct("item_at").alias("n_windows"), (F.max("item_at") + WORDS).alias("item_length")
    )
    wanted = saved(wanted.join(sizes, "item_id"))
    windows = template_windows(source, "doc_id", "text_key")
    windows = windows.select("*", F.explode(F.array_distinct(F.array(_hash("_form"), _hash("_named")))).alias("hash"))
    if wanted.count() <= MOST_BROADCAST_WINDOWS:
        matches = windows.join(F.broadcast(wanted), "hash").withColumn("slots", _slots())
    else:  # whole texts must not travel with each of their windows
        matches = windows.filter(_telling("_named")).select("doc_id", "text_key", "at", "hash", _slots().alias("slots")).join(wanted, "hash")
    # Where the item has a name and the document none, the document has the same word in another case.
    value = lambda item, k: F.struct(item.alias("item_slots"), F.coalesce(F.get("slots", k), item).alias("slots"))
    pairs = F.filter(F.transform("item_slots", value), lambda p: p["item_slots"].isNotNull())
    found = (
        matches.withColumn("place", F.explode(_places()))
        .groupBy("doc_id", "text_key", "item_id", "n_windows", "place")
        .agg(
            F.size(F.collect_set("item_at")).alias("n_found"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
        )
        .filter(F.col("n_found") >= SIMILARITY * F.col("n_windows"))
    )
    n_values = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"])))
    same = ~F.exists("pairs", lambda p: p["item_slots"] != p["slots"])
    best = F.max(F.struct((F.col("n_found") / F.col("n_windows")).alias("coverage"), same.alias("same")))
    found = (
        found.filter(n_values >= SIMILARITY * F.size("pairs"))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.coverage", (~F.col("best.same")).alias("changed"), "text_key")
    )
    short = saved(_short_phrases(questions, "item_id"))
    if short.isEmpty():
        return found
    lines = source.select("doc_id", "text_key", F.explode(F.array_append(F.split("text", "\n"), F.col("text"))).alias("text"))
    filled = _short_phrases(lines, "doc_id", "text_key").join(short.filter("item_id IS NOT NULL"), "phrase")
    return found.unionByName(
        filled.select("doc_id", "item_id", F.lit(1.0).alias("coverage"), F.lit(False).alias("changed"), "text_key").distinct()
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    key = free_name(docs, "found_key")
    found = saved(contained_items(docs, items, id_col, text_col, item_col).select(F.col("text_key").alias(key)).distinct())
    return docs.join(found, text_key(text_col) == F.col(key), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The items of `benchmark` that each document of `documents` contains."""
    found = contained_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return found.drop("text_key")
