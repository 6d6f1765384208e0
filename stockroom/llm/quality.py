"""Scoring documents for quality by attention over their passages.

A document is a bag of passages with one label.  Every passage is encoded on its
own; gated attention, learned from the document labels, says how much each
passage counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.llm.labelled import id_remainder, labelled_sample

SAMPLE_ROWS = 4_000
PASSAGE_WORDS = 60
HIDDEN = 16
GOOD_SCORE = 0.3
HELD_OUT = 0  # of five parts

# Kinds of bytes: lower case, upper case, digits, sentence marks, pipes, other symbols, beyond ASCII.
KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b".,;:?'\"()-", b"|",
                                b"!#$%&*+/<=>@[\\]^_`{}~", range(128, 256)), 1):
    KINDS[list(_bytes)] = _kind


def passage_features(text: str) -> np.ndarray:
    """One row of surface features for each passage of ``PASSAGE_WORDS`` words; at least one row."""
    words = text.split()
    rows = []
    for start in range(0, max(1, len(words)), PASSAGE_WORDS):
        own = words[start:start + PASSAGE_WORDS]
        joined = "".join(own).encode()
        chars, count = max(1, len(joined)), max(1, len(own))
        shares = np.bincount(KINDS[np.frombuffer(joined, np.uint8)], minlength=8) / chars
        repeats = sum(a == b for a, b in zip(own, own[1:]))
        rows.append([*np.sqrt(shares), len(set(own)) / count, repeats / count, chars / count / 10,
                     max(map(len, own), default=0) ** 0.5 / 5, sum(w[-1] in ".,;:" for w in own) / count,
                     sum(len(w) < 4 for w in own) / count, np.log1p(len(own)), float(not own)])
    return np.array(rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Encoder (``encode``), attention (``content``, ``gate``, ``attend``) and scorer (``judge``)."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags of passages that begin at ``starts``, with what led to them."""
        p = self.parts
        x = np.column_stack([np.clip((passages - self.mean) / self.scale, -6, 6), np.ones(len(passages))])
        sizes = np.diff(np.append(starts, len(x)))
        code = np.tanh(x @ p["encode"])
        content, gate = np.tanh(code @ p["content"]), _sigmoid(code @ p["gate"])
        energy = (content * gate) @ p["attend"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(code * weight[:, None], starts)
        score = _sigmoid(bag @ p["judge"][:-1] + p["judge"][-1])
        return {"x": x, "sizes": sizes, "code": code, "content": content, "gate": gate, "weight": weight,
                "bag": bag, "score": score}

    def slopes(self, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for each part."""
        p, each = self.parts, lambda bags: np.repeat(bags, f["sizes"], axis=0)
        wrong = (f["score"] - labels) / len(labels)
        to_bag = each(wrong[:, None] * p["judge"][:-1])
        to_energy = f["weight"] * ((to_bag * f["code"]).sum(axis=1) - (to_bag * each(f["bag"])).sum(axis=1))
        to_mix = to_energy[:, None] * p["attend"]
        to_content = to_mix * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_mix * f["content"] * f["gate"] * (1 - f["gate"])
        to_code = to_bag * f["weight"][:, None] + to_content @ p["content"].T + to_gate @ p["gate"].T
        return {"encode": f["x"].T @ (to_code * (1 - f["code"] ** 2)), "content": f["code"].T @ to_content,
                "gate": f["code"].T @ to_gate, "attend": (f["content"] * f["gate"]).T @ to_energy,
                "judge": np.append(f["bag"].T @ wrong, wrong.sum())}

    def scores(self, texts: list[str]) -> np.ndarray:
        bags = [passage_features(text) for text in texts]
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return self.forward(np.concatenate(bags), starts)["score"] if bags else np.zeros(0)


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, hidden: int = HIDDEN, rounds: int = 40,
             batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Fit the whole model to labelled bags of passages by Adam."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags)
    width = every.shape[1] + 1
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    model = QualityModel(every.mean(axis=0), every.std(axis=0) + 1e-3, {
        "encode": draw(width, hidden), "content": draw(hidden, hidden), "gate": draw(hidden, hidden),
        "attend": draw(hidden), "judge": np.append(draw(hidden), 0.0)})
    first, second = ({k: np.zeros_like(v) for k, v in model.parts.items()} for _ in range(2))
    step = 0
    for turn in range(rounds):
        order = rng.permutation(len(bags))
        for some in np.array_split(order, max(1, len(order) // batch)):
            own = [bags[i] for i in some]
            found = model.forward(np.concatenate(own), np.cumsum([0, *(len(b) for b in own[:-1])]))
            step += 1
            for part, slope in model.slopes(found, labels[some]).items():
                first[part] = 0.9 * first[part] + 0.1 * slope
                second[part] = 0.999 * second[part] + 0.001 * slope ** 2
                size = rate * (1 - turn / rounds)
                model.parts[part] -= size * ((first[part] / (1 - 0.9 ** step))
                                             / (np.sqrt(second[part] / (1 - 0.999 ** step)) + 1e-8)
                                             + decay * model.parts[part])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None, rows: int = SAMPLE_ROWS,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit the model on at most ``rows`` labelled documents.

    ``use`` is a condition on ``id`` that labels must meet.  Passages of a sampled
    text are encoded where it lies; only their features come to the driver.
    Without any label every text scores about one half.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [passage_features(text).astype(np.float32).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(bags, pa.binary())],
                                             names=["label", "bag"])

    width = passage_features("").shape[1]
    found = sorted(labelled_sample(docs, labels, label_col, rows, use, id_col, text_col)
                   .mapInArrow(features, "label int, bag binary").collect(), key=lambda row: bytes(row.bag))
    if not found:
        return fit_bags([passage_features(""), passage_features("")], np.array([0, 1]), rounds=1)
    return fit_bags([np.frombuffer(row.bag, np.float32).reshape(-1, width).astype(float) for row in found],
                    np.array([row.label for row in found], float))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: likelier good) of every row, from its whole text.

    Null and empty texts are one passage without words.  Other columns are ignored.
    """
    docs = pick(docs, id=id_col, text=text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores([text or ""])[0] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())],
                                             names=["id", "score"])

    return docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double"
                           ).withColumnRenamed("id", id_col)


def run_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"), id_remainder(5) != HELD_OUT)
    return score_quality(docs, model).withColumn("id", F.col("doc_id")).select(
        "doc_id", (id_remainder(5) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
