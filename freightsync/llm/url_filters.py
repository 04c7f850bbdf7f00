"""Judge urls by rules and by the reputation of their hosts.

Rules name a host, with its subdomains, and the start of a path; the longest that
fits decides.  All other urls are judged by the share of bad pages among the
labelled pages of their host.  Few labels say little, so shares are shrunk: each
host towards its registered domain, each domain towards its public suffix, and
each suffix towards the whole, as posteriors of beta-binomial models whose
strength is estimated from the spread between the groups.  A host is blocked if
even the lower bound of its posterior is above a limit.

Everything runs as SQL expressions.  Urls without `://` and null urls have an
empty host, which has a reputation like any other.  Labels that name no page, null
labels, repeated rows, null ids and an empty table of labels are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.scratch import Scratch, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two parts, such as co.uk.
SUFFIX = r"([^.]+[.])?((?:(?:ac|co|com|edu|gov|net|org)[.][a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class Rule:
    """`site` is a host and the start of a path, such as `example.com/de/`."""

    site: str
    verdict: str


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)


@dataclass(frozen=True)
class Reputation:
    """Block a host if its share of bad pages is above `limit` with some 95 % probability."""

    limit: float = 0.5
    deviations: float = 1.645


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: tuple[Rule, ...], value) -> Column:
    """`value` of the longest rule that fits the columns host and path; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        host, slash, path = rule.site.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        out = F.when(own & F.col("path").startswith(slash + path), value(rule)).otherwise(out)
    return out


def _strength(groups: DataFrame) -> float:
    """How many labels a prior is worth: by moments, from the spread of the groups' shares."""
    n, bad = F.col("n"), F.col("bad")
    row = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(n * n).alias("nn"), F.sum(bad * bad / n).alias("bb")
    ).first()
    if row["k"] < 2 or row["n"] <= row["k"] or not 0 < row["bad"] < row["n"]:
        return 10.0
    share = row["bad"] / row["n"]
    between = (row["bb"] - row["n"] * share**2) / (row["k"] - 1)
    within = (row["bad"] - row["bb"]) / (row["n"] - row["k"])
    typical = (row["n"] - row["nn"] / row["n"]) / (row["k"] - 1)
    alike = max(0.0, (between - within) / (between + (typical - 1) * within)) if between > 0 else 0.0
    return min(1000.0, max(1.0, 1 / alike - 1 if alike else 1000.0))


def host_reputations(hosts: DataFrame, outcomes: DataFrame, rules: Reputation, scratch: Scratch) -> DataFrame:
    """host and its `bound`, the least share of bad pages that its labels and its relatives' allow.

    `hosts` has every host once; `outcomes` has a row (host, bad) per labelled page.
    """
    plain = F.regexp_replace("host", ":[0-9]*$", "")
    domain = F.regexp_extract(plain, SUFFIX, 0)
    counts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    known = scratch.save(
        hosts.join(counts, "host", "left").select(
            "host", domain.alias("domain"), F.regexp_extract(plain, SUFFIX, 2).alias("suffix"), "n", "bad"
        )
    )
    sums = (F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    domains = scratch.save(known.groupBy("domain", "suffix").agg(*sums))
    suffixes = scratch.save(domains.groupBy("suffix").agg(*sums))
    total = suffixes.agg(*sums).first()
    overall = (total["bad"] + 1) / (total["n"] + 2)
    shrunk = lambda prior, weight: (F.coalesce("bad", F.lit(0)) + prior * weight) / (F.coalesce("n", F.lit(0)) + weight)
    weights = [F.lit(_strength(t.filter("n > 0"))) for t in (suffixes, domains, known)]
    by_suffix = suffixes.select("suffix", shrunk(F.lit(overall), weights[0]).alias("prior"))
    by_domain = scratch.save(
        domains.join(by_suffix, "suffix").select("domain", shrunk(F.col("prior"), weights[1]).alias("prior"))
    )
    mean, size = shrunk(F.col("prior"), weights[2]), F.coalesce("n", F.lit(0)) + weights[2]
    return known.join(by_domain, "domain").select(
        "host", (mean - rules.deviations * F.sqrt(mean * (1 - mean) / (size + 1))).alias("bound")
    )


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    reputation: Reputation | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits, verdict, and the host's bound.

    `labels` has a row (page_id, bad) per labelled page.
    """
    reputation = reputation or Reputation()
    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = labels.filter("bad is not null").select("page_id", F.col("bad").cast("int").alias("bad"))
    with Scratch() as scratch:
        hosts = parts.select("host").distinct()
        outcomes = parts.select("page_id", "host").join(judged, "page_id").select("host", "bad")
        bounds = saved(host_reputations(hosts, outcomes, reputation, scratch))
    by_host = F.when(F.col("bound") > reputation.limit, "block").otherwise("allow")
    return parts.join(bounds, "host").select(
        "page_id",
        "host",
        "path",
        _fitting(rules, lambda r: F.lit(r.site)).alias("rule"),
        F.coalesce(_fitting(rules, lambda r: F.lit(r.verdict)), by_host).alias("verdict"),
        "bound",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every url of `pages`; a page is bad if `labels` calls it toxic or of low quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    return judge_urls(
        spark.read.parquet(f"{sf_dir}/pages.parquet"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    )
