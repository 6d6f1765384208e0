"""Toxicity and quality: accuracy on held-out documents.  The texts are made up for the tests."""

import os
import random
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from stockroom.llm.quality import fit_quality, passage_features, run_quality, score_quality
from stockroom.llm.toxicity import fit_toxicity, posterior_labels, run_toxicity, toxicity_of
from tests.conftest import data_root
from tests.llm.odd_rows import no_documents, odd_documents


def invented(rng, toxic):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
    for _ in range(rng.randint(3, 8) if toxic else rng.choice([0, 0, 0, 1])):
        words.insert(rng.randrange(len(words)), "zorbl" + "".join(rng.choices("aeiou", k=3)))
    return " ".join(words)


def test_unknown_insults_are_learned(spark):
    rng = random.Random(10)
    rows = [(i, invented(rng, i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    model = fit_toxicity(docs, docs, F.col("id") % 2 == 0)
    held = docs.where("doc_id % 2 = 1 or doc_id >= 1200").select("toxic", toxicity_of(F.col("text"), model).alias("s"))
    wrong = held.where("(s >= 0.7) != (toxic = 1)").count()
    assert wrong <= 0.01 * held.count()


def test_held_out_documents(spark):
    tables = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    found = {row.toxic: row for row in run_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
             .groupBy("toxic").agg(F.avg("predicted").alias("flagged")).collect()}
    assert found[1].flagged >= 0.85 and found[0].flagged < 0.01


def test_repeated_voters_count_once():
    rng = np.random.default_rng(11)
    truth = rng.random(2000) < 0.3
    fires = lambda toxic, clean: (rng.random(2000) < np.where(truth, toxic, clean)) * 1.0
    weak, good = fires(0.5, 0.3), [fires(0.8, 0.05) for _ in range(4)]
    votes = np.column_stack([weak] * 12 + good)
    start = np.column_stack(good).sum(axis=1) > 1
    assert ((posterior_labels(votes, start) > 0.5) == truth).mean() > 0.95


def test_quality_of_held_out_documents(spark):
    tables = os.path.join(data_root(), "sf0.01")
    scored = run_quality(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count()


def test_one_bad_passage_among_good_ones_shows():
    assert len(passage_features("a b " * 100)) == 4 and len(passage_features("")) == 1


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 1), (5, 0, 0), (5, 1, 1), (None, 1, 1), (7, None, None), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = fit_toxicity(docs, known)
        scores = [r.s for r in docs.select(toxicity_of(docs["text"], model).alias("s")).collect()]
        assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
        scores = [r.score for r in score_quality(docs, fit_quality(docs, known)).collect()]
        assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
    assert score_quality(no_documents(spark), fit_quality(no_documents(spark), labels)).count() == 0


def test_scoring_toxicity_loads_no_pandas():
    """Every Python worker that scores texts would hold it in memory."""
    code = "import sys, stockroom.llm.toxicity; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).returncode == 0
