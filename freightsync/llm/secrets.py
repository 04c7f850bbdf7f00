"""Find credentials in texts: known forms, and tokens that look random.

Known forms are assignments to words such as `password`, access key ids and long
runs of hexadecimal digits.  Any other long token is tested for randomness in the
encoding its characters suggest (hexadecimal, base 32, 36 or 64): a chi-squared
test for a uniform alphabet, a runs test about the alphabet's middle, and lag-one
serial correlation.  Those that pass all three are discoveries only if ordinary
text would hardly produce them: the ratio of a token's probability as text to that
as random characters is a p-value for "ordinary text", and the
Benjamini-Hochberg rule is applied to it within each class of token lengths,
over the tokens of all documents.

Everything runs as SQL expressions; the counts behind the rule form a small
histogram whose size does not depend on the input.  Null texts are empty.  Null
ids, repeated rows and further columns of any name are allowed.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.llm.native import free_name, text_of

KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[a-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
#: An assigned value counts from six characters on.
LONG_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[a-z0-9+/_.=-]{6,}$"""
FALSE_DISCOVERIES = 0.01
#: A random token fails a test of the battery with about one in a thousand.
MOST_DEVIATION = 3.3

ALPHABETS = {
    16: "0123456789abcdef",
    32: "abcdefghijklmnopqrstuvwxyz234567",
    36: "0123456789abcdefghijklmnopqrstuvwxyz",
    64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: English letter frequencies in per cent, from a to z.
LETTERS = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1]
#: Width, in powers of ten, and number of the bins that p-values are counted in.
BIN, BINS = 0.25, 400
CLASSES = 31


def _text_odds() -> list[float]:
    """By ASCII code: log10 of a character's probability in long tokens of ordinary text."""
    share = [0.002] * 128
    for k, percent in enumerate(LETTERS):
        share[97 + k] = 0.85 * percent / 100
        share[65 + k] = 0.06 * percent / 100
    for k in range(48, 58):
        share[k] = 0.006
    return [math.log10(x) for x in share]


def _size(token: Column) -> Column:
    """How many characters the alphabet has that the token seems to be written in."""
    return (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(token.rlike("^([a-z2-7]+|[A-Z2-7]+)=*$"), 32)
        .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
    )


def _deviation(token: Column) -> Column:
    """The largest standard score of the three tests under uniform random characters."""
    size = _size(token)
    alphabet = F.when(size == 16, ALPHABETS[16]).when(size == 32, ALPHABETS[32]).when(size == 36, ALPHABETS[36]).otherwise(ALPHABETS[64])
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_", "+/")
    plain = F.when(size < 64, F.lower(plain)).otherwise(plain)
    codes = F.transform(F.split(plain, ""), lambda c: F.position(c, alphabet).cast("double") - 1)
    n, k = F.length(plain), size.cast("double")
    zero, none = F.lit(0.0), F.lit(-1.0)

    def tally(a: Column, x: Column) -> Column:
        run = F.when(a["last"] == x, a["run"] + 1).otherwise(1.0)
        return F.struct(x.alias("last"), run.alias("run"), (a["squares"] + 2 * run - 1).alias("squares"))

    start = F.struct(none.alias("last"), zero.alias("run"), zero.alias("squares"))
    chi = F.aggregate(F.array_sort(codes), start, tally, lambda a: k * a["squares"] / n - n)
    spread = 2 / (9 * (k - 1))
    uniform = (F.cbrt(chi / (k - 1)) - (1 - spread)) / F.sqrt(spread)

    middle = (k - 1) / 2

    def follow(a: Column, x: Column) -> Column:
        first = a["last"] < 0
        turn = F.when(first | ((a["last"] > middle) == (x > middle)), 0.0).otherwise(1.0)
        product = F.when(first, 0.0).otherwise((a["last"] - middle) * (x - middle))
        return F.struct(x.alias("last"), (a["turns"] + turn).alias("turns"), (a["products"] + product).alias("products"))

    start = F.struct(none.alias("last"), zero.alias("turns"), zero.alias("products"))
    order = F.aggregate(codes, start, follow)
    runs = (2 * order["turns"] - (n - 1)) / F.sqrt(n - 1)
    serial = order["products"] * 12 / (k * k - 1) / F.sqrt(n - 1)
    return F.greatest(F.abs(uniform), F.abs(runs), F.abs(serial))


def _bin(token: Column) -> Column:
    """The bin of the token's p-value as ordinary text; higher bins are less likely text."""
    odds = F.array(*map(F.lit, _text_odds()))
    text = F.aggregate(F.split(token, ""), F.lit(0.0), lambda a, c: a + F.get(odds, F.ascii(c)))
    return F.least(F.greatest(-(text + F.length(token) * F.log10(_size(token))) / BIN, F.lit(0)), F.lit(BINS)).cast("int")


def _class(token: Column) -> Column:
    """Tokens whose lengths have as many binary digits are judged together."""
    return F.least(F.floor(F.log2(F.length(token))), F.lit(CLASSES - 1)).cast("int")


def _mixed(token: Column) -> Column:
    return token.rlike("[0-9]") & token.rlike("[A-Za-z]")


def discovery_bounds(texts: DataFrame) -> list[int]:
    """By class of lengths: the lowest bin that keeps false discoveries below their share."""
    tokens = texts.select(F.explode(F.regexp_extract_all("text", F.lit(PATTERNS["random"]), F.lit(0))).alias("token"))
    counts = (
        tokens.filter(_mixed(F.col("token")))
        .select(_class(F.col("token")).alias("class"), _bin(F.col("token")).alias("bin"), (_deviation(F.col("token")) < MOST_DEVIATION).alias("random"))
        .groupBy("class", "bin")
        .agg(F.count("*").alias("n"), F.count_if("random").alias("n_random"))
        .collect()
    )
    tested: dict[int, int] = defaultdict(int)
    found: dict[int, dict[int, int]] = defaultdict(dict)
    for row in counts:
        tested[row["class"]] += row["n"]
        found[row["class"]][row["bin"]] = row["n_random"]
    bounds = [BINS + 1] * CLASSES
    for kind, bins in found.items():
        above = 0
        for level in sorted(bins, reverse=True):
            above += bins[level]
            if tested[kind] * 10 ** (-BIN * level) <= FALSE_DISCOVERIES * above:
                bounds[kind] = level
    return bounds


def _spans(text: Column, kind: str, keep) -> Column:
    """Start and stop of the matches to keep, from the lengths of matches and of what lies between them."""
    pattern = F.lit(PATTERNS[kind])
    between = F.split(text, PATTERNS[kind])
    none = F.expr("cast(array() as array<struct<start:int,rank:int,stop:int>>)")

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["between"])
        stop = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop"))
        spans = F.when(x["match"].isNotNull() & keep(x["match"]), F.concat(a["spans"], F.array(span))).otherwise(a["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    parts = F.arrays_zip(between.alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    walk = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda a: a["spans"])
    return F.when(F.regexp_like(text, pattern), walk).otherwise(none)


def with_secrets(docs: DataFrame, text_col: str = "text", to: str = "secrets") -> DataFrame:
    """Add an array of the secrets in each text: start, rank of the kind in KINDS, and stop.

    Places count code points; a span ends before `stop`.  Spans are in order of
    their start.  Random tokens that overlap a known form are left out.
    """
    text = text_of(text_col)
    bounds = F.array(*map(F.lit, discovery_bounds(docs.select(text.alias("text")))))
    likely = lambda t: _mixed(t) & (_bin(t) >= F.get(bounds, _class(t))) & (_deviation(t) < MOST_DEVIATION)
    known = F.concat(
        _spans(text, "assign", lambda m: m.rlike(LONG_VALUE)),
        _spans(text, "access", lambda m: F.lit(True)),
        _spans(text, "hex", lambda m: F.lit(True)),
    )
    sure, other = free_name(docs, "known"), free_name(docs, "random")
    new = lambda r: ~F.exists(sure, lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"]))
    return (
        docs.withColumns({sure: known, other: _spans(text, "random", likely)})
        .withColumn(to, F.array_sort(F.concat(sure, F.filter(other, new))))
        .drop(sure, other)
    )


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by `<secret>`; all else stays as it is."""
    text = F.col(text_col)

    def step(a: Column, s: Column) -> Column:
        kept = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        return F.when(
            s["start"] >= a["at"], F.struct(s["stop"].alias("at"), F.concat(a["out"], kept, F.lit("<secret>")).alias("out"))
        ).otherwise(F.struct(F.greatest(a["at"], s["stop"]).alias("at"), a["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))
    spans = free_name(docs, "secrets")
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
    return with_secrets(docs, text_col, spans).withColumn(text_col, clean).select(docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in every text of `documents`."""
    docs = with_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ","
    )
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return docs.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(KINDS[3]).alias(f"n_{KINDS[3]}"),
    )
