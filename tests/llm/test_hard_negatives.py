"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import hard_negatives
from stockroom.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score long, number string"


def expected(rows, asks, positives=5, negatives=3):
    rows = [(name, label, [math.floor(256 * x) for x in vector]) for name, label, vector in rows]
    for at, (anchor, label, vector) in enumerate(rows):
        if asks(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), name, other_label)
                            for i, (name, other_label, other) in enumerate(rows) if i != at)
            for minus, positive, _ in [row for row in scored if row[2] == label][:positives]:
                fits = [(name, -s) for s, name, other in scored if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
                yield from ((anchor, positive, rank, name, -minus, s) for rank, (name, s) in enumerate(fits[:negatives], 1))


def mined(spark, rows):
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, mine_hard_negatives(frame, F.col("id") % 10 == 0).collect()))


@pytest.mark.parametrize("spread", [0.1, 1.0, 3e5])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 24 * 64)
    monkeypatch.setattr(hard_negatives, "ASKING", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 24))
    rows = [(i, i % 4, (spread * (centres[i % 4] + centres[i % 3] + rng.normal(size=24))).tolist()) for i in range(400)]
    found = mined(spark, rows)
    assert found == sorted(expected(rows, lambda name: name % 10 == 0)) and found


def test_ties_go_to_smaller_ids(spark):
    rows = [(i, int(i > 30), [1.0, 0.0] if i <= 30 else [0.9, 1.0]) for i in range(90)]
    found = mined(spark, rows)
    assert found == sorted(expected(rows, lambda name: name % 10 == 0))
    assert {row[3] for row in found if row[0] <= 30} == {31, 32, 33}


def test_odd_and_missing_rows(spark):
    good = [(10, 1, [1.0, 1.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.7, 0.4]), (2, 2, [0.7, 0.4]), (20, 3, [0.0, 0.0])]
    odd = [(None, 2, [0.7, 0.4]), (3, None, [0.7, 0.4]), (4, 2, None), (5, 2, []), (6, 2, [0.7, None]),
           (7, 2, [0.7, float("nan")]), (8, 2, [float("inf"), 0.4]), (9, 2, [0.7, 0.4, 0.1])]
    assert mined(spark, good + odd) == sorted(expected(good, lambda name: name % 10 == 0))
    assert mined(spark, []) == []
    assert mined(spark, [(10, 1, [1e300]), (11, 1, [1e300]), (12, 2, [0.9e300])]) == []


def test_anchors_are_not_broadcast_to_the_blocks(spark, capsys, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 8)
    rows = [(i, i % 3, [1.0 + i % 7, 2.0]) for i in range(60)]
    found = mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("id") % 10 == 0)
    assert found.collect()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
