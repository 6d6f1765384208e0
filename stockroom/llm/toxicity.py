"""Scoring documents for toxicity by weak supervision.

Many weak voters - words of a lexicon, phrases, and word beginnings that
labelled documents suggest - each say "toxic" or nothing.  A generative label
model estimates how accurate the voters are and how far they repeat each other,
and gives every sampled document a posterior label.  A linear classifier
learns these labels and scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.llm.labelled import id_remainder, labelled_sample

SAMPLE_ROWS = 8_000
VOTERS = 400
SIGNIFICANCE = 15.0  # of a voter's G statistic: about one in ten thousand by chance
TOXIC_SCORE = 0.7
GIVEN_RIGHT = 0.999  # accuracy of the given labels
HELD_OUT = 1  # of three parts
# Common insults, and phrases of abuse.
LEXICON = ("arsehole", "asshole", "bastard", "bitch", "cretin", "cunt", "dickhead", "disgusting", "dumbass", "faggot",
           "filth", "idiot", "imbecile", "loser", "moron", "pathetic", "retard", "scum", "slut", "stupid", "trash",
           "twat", "vermin", "wanker", "whore", "worthless")
PHRASES = ("drop dead", "go to hell", "i hate you", "kill yourself", "piece of shit", "shut up")
STEMS = (4, 5, 6)
LEVELS = (1, 2, 4)


def text_words(text: str) -> Counter:
    return Counter(re.findall(r"\w+", text.lower()))


def levels(name: str, count: int) -> list[str]:
    """The voters that fire when ``name`` is found ``count`` times: ``idiot``, ``idiot:2`` ..."""
    return [name if least == 1 else f"{name}:{least}" for least in LEVELS if count >= least]


@dataclass
class Voters:
    """Voters by what they look for: words, beginnings of words (``idio*``) and phrases,
    each with the number of times it must occur (``idio*:4``) if that is not once."""

    names: Sequence[str]
    number: dict[str, int] = field(init=False)
    sought: set[str] = field(init=False)
    phrases: list[str] = field(init=False)
    heads: set[str] = field(init=False)

    def __post_init__(self):
        self.number = {name: i for i, name in enumerate(self.names)}
        self.sought = {name.split(":")[0] for name in self.names}
        self.phrases = sorted(name for name in self.sought if " " in name)
        self.heads = {name[:3] for name in self.sought}

    def votes(self, text: str) -> list[int]:
        """The voters that call ``text`` toxic."""
        found: Counter = Counter()
        for word, count in text_words(text).items():
            if word[:3] in self.heads:
                for name in (word, *(word[:n] + "*" for n in STEMS if len(word) >= n)):
                    if name in self.sought:
                        found[name] += count
        lower = text.lower() if self.phrases else ""
        found.update({phrase: lower.count(phrase) for phrase in self.phrases})
        return sorted(self.number[v] for name, count in found.items() for v in levels(name, count) if v in self.number)


def suggest_voters(sample: DataFrame, most: int = VOTERS) -> list[str]:
    """Words and word beginnings that are significantly more frequent in toxic texts."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                counts: Counter = Counter()
                for word, count in text_words(text).items():
                    if len(word) > 2:
                        counts.update({word: count} | {word[:n] + "*": count for n in STEMS if len(word) >= n})
                found = [voter for name, count in counts.items() for voter in levels(name, count)]
                yield pa.RecordBatch.from_pydict({"name": pa.array(found, pa.string()),
                                                  "label": pa.array([label] * len(found), pa.int32())})

    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    if not totals.toxic or totals.toxic == totals["all"]:
        return []
    toxic, clean = totals.toxic, totals["all"] - totals.toxic
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)
    return [row.name_ for row in sample.mapInArrow(names, "name string, label int")
            .groupBy(F.col("name").alias("name_")).agg(F.sum("label").alias("t"), F.count("*").alias("n"))
            .where(F.col("t") * clean > (F.col("n") - F.col("t")) * toxic * 4)
            .withColumn("g", 2 * (part(F.col("t"), toxic / (toxic + clean))
                                  + part(F.col("n") - F.col("t"), clean / (toxic + clean))))
            .where(F.col("g") > SIGNIFICANCE).orderBy(F.desc("g"), "name_").limit(most).collect()]


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of each row (documents by voters, 0 or 1) being toxic under the label model.

    Expectation maximisation over the voters' firing rates in toxic and clean texts.  The
    labels ``given`` start it and stay in it, as one more voter whose accuracy is known.
    What two voters share beyond the label is their correlation; a voter counts the less,
    the more others repeat it.
    """
    post = given.astype(float)
    said = np.where(given > 0, 1, -1) * np.log(GIVEN_RIGHT / (1 - GIVEN_RIGHT))
    for _ in range(rounds):
        toxic = (votes.T @ post + 0.5) / (post.sum() + 1)
        clean = (votes.T @ (1 - post) + 0.05) / ((1 - post).sum() + 1)
        rest = votes - np.outer(post, toxic) - np.outer(1 - post, clean)
        rest /= np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        repeated = np.clip(rest.T @ rest, 0, 1)
        np.fill_diagonal(repeated, 1)
        odds = votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))
        prior = np.clip(post.mean(), 1e-3, 1 - 1e-3)
        post = sigmoid(np.log(prior / (1 - prior)) + said + odds @ (1 / repeated.sum(axis=1)))
    return post


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities ``target``; the last one is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = sigmoid(x @ weights)
        slope = x.T @ (target - p) - penalty * weights
        weights += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), slope)
    return weights


@dataclass
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str) -> float:
        return float(sigmoid(self.weights[-1] + self.weights[self.voters.votes(text)].sum()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None, rows: int = SAMPLE_ROWS,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 lexicon: Sequence[str] = LEXICON, phrases: Sequence[str] = PHRASES) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents.

    ``use`` is a condition on ``id`` that labels must meet.  Without toxic and clean
    labels to learn from, each lexicon entry counts as firm evidence of its own.
    """
    sample = labelled_sample(docs, labels, label_col, rows, use, id_col, text_col).dropDuplicates(["text"])
    voters = Voters(list(dict.fromkeys([*lexicon, *phrases, *suggest_voters(sample)])))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([voters.votes(text) for text in batch.column("text").to_pylist()],
                                                 pa.list_(pa.int32()))], names=["label", "voters"])

    found = sample.mapInArrow(votes, "label int, voters array<int>").collect()
    votes_seen = np.zeros((len(found), len(voters.names)))
    for row, seen in zip(votes_seen, found, strict=True):
        row[seen.voters] = 1
    labels_seen = np.array([row.label for row in found])
    if len(set(labels_seen)) < 2:
        return ToxicityModel(voters, np.append(np.full(len(voters.names), 6.0), -3.0))
    return ToxicityModel(voters, fit_linear(votes_seen, posterior_labels(votes_seen, labels_seen)))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score of ``text``, 0 to 1, higher: likelier toxic.

    Whole texts are scored; null and empty ones get the score of a text without any hit.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(text.as_py() or "") for text in texts), pa.float64())

    return score(text)


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"), id_remainder(3) != HELD_OUT)
    return pick(docs, id="doc_id", text="text").select(
        F.col("id").alias("doc_id"), (id_remainder(3) == HELD_OUT).alias("held_out"),
        toxicity_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
