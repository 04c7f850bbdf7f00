"""Mined negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from freightsync.llm.hard_negatives import MiningRules, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, id string"


def table() -> list[tuple]:
    """Invented vectors with many equal ones, and odd rows."""
    rng = random.Random(3)
    vectors = [[rng.randint(-4, 8) / 8 for _ in range(6)] for _ in range(60)]
    rows = [(k, rng.randint(0, 2), vectors[rng.randint(0, 59)] if k % 3 else vectors[0], "x", "y") for k in range(400)]
    odd = [(500, None, vectors[1]), (600, 1, None), (700, 1, [None, *vectors[1][1:]]), (800, 1, [math.nan] * 6)]
    odd += [(900, 1, [math.inf] * 6), (None, 1, vectors[2]), (1000, 9, vectors[3]), (1100, 1, [0.0] * 6), (1200, 1, vectors[4][:3])]
    return rows + [(*r, None, None) for r in odd] + rows[:30]


def plain(rows: list[tuple], anchors: int, rules: MiningRules) -> set[tuple]:
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(rules.scale * x) for x in vector]
    out = set()
    for a in (k for k in usable if k % anchors == 0):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k) for k, (_, v) in usable.items() if k != a)
        alike = [(k, -s) for s, k in scored if usable[k][0] == label][: rules.positives]
        for p, top in alike:
            fits = [(k, -s) for s, k in scored if usable[k][0] != label and rules.low * top <= -100 * s <= rules.high * top]
            out |= {(a, p, rank, k, top, s) for rank, (k, s) in enumerate(fits[: rules.negatives], 1)}
    return out


@pytest.mark.parametrize("rules", [MiningRules(), MiningRules(positives=3, negatives=2, anchors_at_once=7)])
def test_negatives_are_those_of_a_plain_search(spark, rules):
    rows = table()
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 20 == 0, rules).collect()
    assert len(found) == len(set(found)) > 100
    assert {tuple(r) for r in found} == plain(rows, 20, rules)


def test_no_rows_and_no_anchors(spark):
    docs = spark.createDataFrame(table(), SCHEMA)
    assert mine_hard_negatives(docs.limit(0), F.col("id") % 20 == 0).count() == 0
    assert mine_hard_negatives(docs, F.lit(False)).count() == 0
