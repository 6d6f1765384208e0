"""Source mixing: targets by repeated resharing, and what the mix takes."""

import random

import pytest
from pyspark.sql import functions as F

from stockroom.llm.mixing import mix_sources
from tests.llm.odd_rows import no_documents, odd_documents


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets found step by step: share by weight, stop at the limit, share the rest again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_sources -= full
    return targets


def test_targets_and_words_taken(spark):
    rng = random.Random(3)
    docs = [(i, "w " * rng.randint(0, 40), rng.choice([None, "a", "b", "é", "B", "c", "c", "c", "c", "c", "c", "z"]))
            for i in range(3000)] + [(3000 + i, "one two", "0") for i in range(4)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(7)
    rows = {r.doc_id: r for r in mix_sources(frame).collect()}
    sizes, taken = {}, {}
    for name, text, source in docs:
        assert rows[name].size == len(text.split())
        assert rows[name].taken == rows[name].copies * rows[name].size <= 3 * rows[name].size
        sizes[source] = sizes.get(source, 0) + rows[name].size
        taken[source] = taken.get(source, 0) + rows[name].taken
    targets = reshared(sizes)
    for name, _, source in docs:
        assert rows[name].source_size == sizes[source]
        assert rows[name].target == pytest.approx(targets[source])
        # Complete epochs precede the fractional one.
        assert rows[name].copies - rows[name].target // sizes[source] in (0, 1)
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)  # half of the largest document
    assert sorted(mix_sources(frame.repartition(2)).collect()) == sorted(rows.values())


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                    F.when(F.col("id") < 2000, "x").otherwise("y").alias("source"))
    quality = F.lit(1.0)
    even = mix_sources(docs, weights=(1, 3), quality=quality).where("doc_id < 2000 and copies > 0").count()
    assert even == 1000
    good = F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.2)
    drawn = mix_sources(docs, weights=(1, 3), quality=good).where("doc_id < 2000 and copies > 0")
    assert drawn.where("doc_id % 2 = 0").count() > 700


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert mix_sources(docs).where("copies is null or taken is null").count() == 0
    assert mix_sources(docs).count() == docs.count()
    assert mix_sources(no_documents(spark)).count() == 0
    assert mix_sources(docs.where("text is null")).first().taken == 0
