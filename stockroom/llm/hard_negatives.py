"""Mining hard negatives: vectors of another label that are nearly as near as a positive one.

Vectors are kept in blocks and by dimension.  For every anchor a block is read a few
dimensions at a time, those first in which the anchor is largest.  What the dimensions
still unread can add lies between bounds that follow from the block's least and greatest
values, and vectors that can no longer be an answer are left out of the rest of the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.session import materialize

BLOCK_NUMBERS = 1 << 18  # components in a block of vectors
ASKING = 1024  # anchors that are compared with a block at once
FIRST_STEP = 8  # dimensions read at first; every step reads twice as many as the one before
EXACT = 2.0 ** 53  # doubles hold all whole numbers up to this
LONGEST = 2 ** 63 - 1


class Block:
    """Vectors by dimension, with their ids, labels and row numbers."""

    def __init__(self, rows: list[dict]):
        self.ids, self.labels, self.numbers = (
            np.array([row[name] for row in rows]) for name in ("id", "label", "number"))
        self.columns = np.ascontiguousarray(np.array([np.frombuffer(row["vector"]) for row in rows]).T)
        self.extremes = np.array([self.columns.min(axis=1), self.columns.max(axis=1)])

    def scan(self, anchor: np.ndarray, alive: np.ndarray, needed: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Which of the rows ``alive`` stay needed to the end, and their inner products with ``anchor``.

        ``needed(low, high)`` says, for bounds of each row's product, which rows can be an answer.
        """
        columns, extremes = self.columns, self.extremes
        if np.abs(extremes).max() * np.abs(anchor).sum() >= EXACT:  # add up Python's integers instead
            columns, extremes, anchor = (np.vectorize(int, otypes=[object])(x) for x in (columns, extremes, anchor))
        order = np.argsort(-np.abs(anchor), kind="stable")
        reach = anchor[order] * extremes[:, order]
        least, most = reach.min(axis=0), reach.max(axis=0)
        score, start, step = np.zeros(len(alive), columns.dtype), 0, FIRST_STEP
        while start < len(order) and len(alive):
            read = order[start:start + step]
            if 8 * len(alive) < len(self.ids):
                score = score + anchor[read] @ columns[read].take(alive, axis=1)
            else:  # reading whole columns is faster than picking many rows from them
                score = score + (anchor[read] @ columns[read])[alive]
            start, step = start + step, step * 2
            stay = needed(score + least[start:].sum(), score + most[start:].sum())
            alive, score = alive[stay], score[stay]
        return alive, score

    def best(self, rows: np.ndarray, score: np.ndarray, most: int) -> Iterator[tuple]:
        """Id and product of the ``most`` best of ``rows``, ties to the smaller id."""
        for i in np.lexsort((self.ids[rows], -score))[:most]:
            yield self.ids[rows[i]].item(), max(-LONGEST, min(int(score[i]), LONGEST))


def _lower_limit(low: np.ndarray, most: int) -> float:
    """A product that at least ``most`` rows reach, or minus infinity."""
    return np.partition(low, len(low) - most)[len(low) - most] if len(low) >= most else -np.inf


def _positives(block: Block, anchor: dict, most: int) -> Iterator[tuple]:
    """The best rows of the anchor's own label in ``block``."""
    same = np.flatnonzero((block.labels == anchor["label"]) & (block.numbers != anchor["number"]))
    found = block.scan(np.frombuffer(anchor["vector"]), same, lambda low, high: high >= _lower_limit(low, most))
    for name, score in block.best(*found, most):
        yield anchor["number"], anchor["id"], name, score


def _negatives(block: Block, anchor: dict, most: int, least_share: int, most_share: int) -> Iterator[tuple]:
    """For each positive of the anchor, the best rows of other labels within its window of products."""
    windows = [(-(-least_share * p["score"] // 100), most_share * p["score"] // 100) for p in anchor["positives"]]

    def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for floor, ceiling in set(windows):
            limit = max(floor, _lower_limit(low[(low >= floor) & (high <= ceiling)], most))
            stay |= (high >= limit) & (low <= ceiling)
        return stay

    rows, score = block.scan(np.frombuffer(anchor["vector"]), np.flatnonzero(block.labels != anchor["label"]), needed)
    for place, (positive, (floor, ceiling)) in enumerate(zip(anchor["positives"], windows, strict=True)):
        inside = (score >= floor) & (score <= ceiling)
        for name, found in block.best(rows[inside], score[inside], most):
            yield anchor["number"], place, anchor["id"], positive["id"], positive["score"], name, found


def _ask_blocks(anchors: DataFrame, stored: DataFrame, blocks: int, answer: Callable, schema: str) -> DataFrame:
    """The answers of every block to every anchor.  Anchors travel in groups, blocks stay whole.

    Every block meets every group, so the groups take as much room as there are blocks: they are
    shuffled to the blocks and never collected for a broadcast.
    """
    groups = -(-anchors.count() // ASKING)
    asking = (anchors.groupBy((F.col("number") % max(groups, 1)).alias("group"))
              .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
              .select("anchors", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block")))
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_type = batch.schema.field("anchors").type.value_type.field("id").type
            fields = pa.schema([(name, id_type if name.endswith("_id") else pa.int64()) for name in names])
            for at in range(batch.num_rows):
                block = Block(batch.column("vectors")[at].as_py())
                found = [row for anchor in batch.column("anchors")[at].as_py() for row in answer(block, anchor)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(
                        zip(*found, strict=True), fields, strict=True)], schema=fields)

    return asking.join(stored.hint("merge"), "block").select("anchors", "vectors").mapInArrow(run, schema)


def _packed(scale: int):
    """Vectors in whole numbers, as bytes, which travel more cheaply."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.nan_to_num(np.floor(np.array(v, np.float64) * scale)).tobytes()
                      for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())],
                                             names=["id", "label", "vector"])

    return run


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", positives: int = 5, negatives: int = 3, least_share: int = 50,
                        most_share: int = 95, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the ``positives`` best vectors of an anchor's label.

    ``anchors`` is a condition on the column ``id``.  Components become ``floor(scale * x)``, so
    scores, which are inner products, are whole numbers and exact.  A negative has another
    label and a score from ``least_share`` to ``most_share`` per cent of the positive's; the
    highest come first, ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; products beyond 64 bits count as the largest number that fits.  Null ids and
    labels, and vectors that are null, empty or hold nulls or non-finite numbers, take no part, nor do those of another length than the
    one with the smallest id.  Rows that repeat an id are vectors of their own.  Other columns are ignored.
    """
    rows = pick(vectors, id=id_col, label=label_col, vector=vector_col).withColumn(
        "vector", F.col("vector").cast("array<double>"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = rows.orderBy("id").select(F.size("vector").alias("length")).first()
    length = first.length if first else 1
    id_type, label_type = (rows.schema[name].dataType.simpleString() for name in ("id", "label"))
    known = materialize(
        rows.where(F.size("vector") == length)
        .mapInArrow(_packed(scale), f"id {id_type}, label {label_type}, vector binary")
        .withColumn("number", F.monotonically_increasing_id()), "labelled_vectors")
    blocks = -(-known.count() * length // BLOCK_NUMBERS)
    stored = materialize(known.groupBy((F.col("number") % max(blocks, 1)).alias("block")).agg(
        F.collect_list(F.struct(*known.columns)).alias("vectors")), "vector_blocks")
    asking = known.where(anchors)

    nearest = Window.partitionBy("number").orderBy(F.desc("score"), "positive_id")
    found = _ask_blocks(asking, stored, blocks, lambda block, anchor: _positives(block, anchor, positives),
                        f"number long, anchor_id {id_type}, positive_id {id_type}, score long")
    best = (found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
            .groupBy("number").agg(F.sort_array(F.collect_list(F.struct(
                "place", F.col("positive_id").alias("id"), "score"))).alias("positives")))
    answered = materialize(asking.join(best, "number"), "anchors")

    hardest = Window.partitionBy("number", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (_ask_blocks(answered, stored, blocks, lambda block, anchor: _negatives(
                block, anchor, negatives, least_share, most_share),
                f"number long, place long, anchor_id {id_type}, positive_id {id_type}, positive_score long, "
                f"negative_id {id_type}, negative_score long")
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
