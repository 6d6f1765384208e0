"""Nearest vectors against brute force, and along the curve itself."""

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm.hilbert import hilbert_keys
from stockroom.llm.nearest import nearest_vectors, window


def brute_force(vectors, asks, most=20):
    for query, vector in vectors:
        if asks(query):
            scores = sorted((-float(np.dot(vector, other)), name) for name, other in vectors if name != query)
            yield from ((query, rank, name, -minus) for rank, (minus, name) in enumerate(scores[:most], 1))


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for axes, bits in ((1, 3), (2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[range(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_with_small_blocks(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + 0.5 * rng.normal(size=16)).astype(np.float32)) for i in range(4000)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(frame, F.col("id") % 40 == 0, block=128).collect()}
    true = {(q, n) for q, _, n, _ in brute_force([(i, v.astype(float)) for i, v in vectors], lambda i: i % 40 == 0)}
    assert len(found & true) >= 0.9 * len(true)


def test_recall_without_clusters(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(frame, F.col("id") % 60 == 0, block=16).collect()}
    true = {(q, n) for q, _, n, _ in brute_force(list(enumerate(vectors)), lambda i: i % 60 == 0)}
    assert len(found & true) >= 0.9 * len(true)


def test_windows_grow_with_the_gaps():
    gaps = np.random.default_rng(2).integers(0, 1000, (5000, 4))
    assert window(gaps, 10_000_000, 16)[1] < window(100 * gaps, 10_000_000, 16)[1] < 100_000
    assert window(gaps, 1500, 16) == (1, 1500)


def test_ties_copies_and_odd_vectors(spark):
    same = [1.0, 0.0]
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = ([(i, same) for i in range(200)] + [(200 + i, [0.5, float(i)]) for i in range(5)]
            + [(300 + i, v) for i, v in enumerate(odd)] + [(None, same)])
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string")
    found = sorted(map(tuple, nearest_vectors(frame, F.col("id") % 20 == 0).collect()))
    good = [(i, np.array(v)) for i, v in rows[:205]]
    assert found == sorted(brute_force(good, lambda i: i % 20 == 0))
    few = nearest_vectors(frame.where("vec_id in (0, 1, 202)"), F.col("id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(few, key=lambda r: r["rank"])] == [(1, 1), (2, 202)]
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_ties_at_the_cut_go_to_smaller_ids(spark):
    rows = [(0, [1.0, 1.0, 0.0])] + [(i, [0.5, 0.5, i / 64]) for i in range(1, 60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("id") == 0).orderBy("rank").collect()
    assert [row.vec_id for row in found] == list(range(1, 21)) and {row.score for row in found} == {1.0}
