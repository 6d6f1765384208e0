"""Approximate nearest neighbours along several Hilbert curves.

Each curve orders all vectors by a random projection of their own, shifted by a
random offset.  Near vectors tend to be near on some of the curves, so a query is
compared with the vectors around it on each curve and the best of all are kept.

How far around depends on the vectors and grows with their number.  It is measured:
a sample of the queries is compared with all vectors, and the windows are made so wide
that they hold the neighbours found.  Where such windows would save little, as
among many vectors without clusters, every query is compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.llm.hilbert import hilbert_keys
from stockroom.operators.sequences import running_sum
from stockroom.session import materialize

NEIGHBOURS = 20
CURVES = 20
BLOCK, LARGEST_BLOCK = 1024, 65_536  # vectors that are compared at once
PROBES = 256  # queries that are compared with all vectors to find how wide windows must be
FOUND = 0.95  # share of their neighbours that the windows must hold
SCORES = 1 << 22  # held at once
PAIRS = 1 << 16  # scored again at once
AXES, BITS = 6, 4
SAMPLE_ROWS = 4096
SEED = 5


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _curve_keys(sample: np.ndarray, curves: int, seed: int):
    """The place of every vector on every curve."""
    rng = np.random.default_rng(seed)
    axes = min(AXES, sample.shape[1])
    projections = [np.linalg.qr(rng.normal(size=(sample.shape[1], axes)))[0] for _ in range(curves)]
    shifts = [rng.uniform(-0.3, 0.3, axes) for _ in range(curves)]
    spreads = [((sample @ p).mean(axis=0), (sample @ p).std(axis=0) + 1e-12) for p in projections]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch.column("vector"))
            for curve, (projection, shift, (mean, spread)) in enumerate(zip(projections, shifts, spreads, strict=True)):
                # The logistic function fills the cells of the grid about evenly.
                even = 1 / (1 + np.exp(-1.7 * np.clip((vectors @ projection - mean) / spread + shift, -20, 20)))
                keys = hilbert_keys(np.minimum((even * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([curve] * len(keys), pa.int32()), pa.array(keys), batch.column("node")],
                    names=["curve", "key", "node"])

    return run


def _best(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, most: int) -> pa.RecordBatch:
    """The ``most`` best of ``vectors`` for each query, ties going to the smaller node."""
    scores = queries @ vectors.T
    most = min(most, scores.shape[1])
    last = np.partition(scores, -most, axis=1)[:, -most]
    rounding = 1e-13 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    asked, found = np.nonzero(scores >= (last - rounding)[:, None])
    # Added up in the same order for all, so that equal products compare equal.
    exact = np.concatenate([(queries[asked[at:at + PAIRS]] * vectors[found[at:at + PAIRS]]).sum(axis=1)
                            for at in range(0, len(asked), PAIRS)])
    order = np.lexsort((nodes[found], -exact, asked))
    asked = asked[order]
    order = order[np.arange(len(asked)) - np.searchsorted(asked, asked) < most]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(names, most)), pa.array(nodes[found[order]]), pa.array(exact[order])],
        names=["query", "node", "score"])


def _best_of_all(queries: np.ndarray, names: np.ndarray, most: int):
    """The best vectors of each batch for a few queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _best(queries, names, _vectors(batch.column("vector")), np.array(batch.column("node").to_pylist()), most)

    return run


def _best_in_blocks(most: int):
    """Each query's nearest vectors within a block, from rows sorted by curve, block and ``asks``."""

    def unpacked(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(row[4] for row in rows), np.float64).reshape(len(rows), -1),
                np.array([row[3] for row in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (
            "curve", "block", "asks", "node", "vector")), strict=True))
        for _, block in groupby(rows, key=itemgetter(0, 1)):
            for asks, part in groupby(block, key=itemgetter(2)):
                if not asks:
                    vectors, nodes = unpacked(list(part))
                    continue
                while some := list(islice(part, max(1, SCORES // len(nodes)))):
                    yield _best(*unpacked(some), vectors, nodes, most)

    return run


def _blocks(reach: int, block: int) -> tuple[int, int]:
    """The size of blocks, and how many on each side of a query's own hold all within ``reach``."""
    size = max(block, min(reach // 8, LARGEST_BLOCK))
    return size, -(-reach // size)


def window(gaps: np.ndarray, vectors: int, block: int) -> tuple[int, int]:
    """How many curves to use and how far to look on each, for the fewest comparisons.

    ``gaps`` holds, for pairs of a query and a true neighbour, how far apart they are on
    each curve.  One curve looked at as a whole compares everything; more are used
    if they save at least half of that.
    """
    best, choice = vectors / 2, (1, vectors)
    for curves, closest in enumerate(np.minimum.accumulate(gaps, axis=1).T, 1):
        reach = max(1, int(np.quantile(closest, FOUND, method="higher"))) if len(closest) else 1
        size, beside = _blocks(reach, block)
        if (compared := curves * size * (2 * beside + 1)) < best:
            best, choice = compared, (curves, reach)
    return choice


def nearest_vectors(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    neighbours: int = NEIGHBOURS, curves: int = CURVES, block: int = BLOCK,
                    seed: int = SEED) -> DataFrame:
    """The ``neighbours`` vectors found with the largest inner product for each query.

    ``queries`` is a condition on the column ``id`` that says which rows ask; all rows but
    the query's own answer.  Returns ``query_id``, ``rank`` (from 1), the id and ``score``,
    ties going to the smaller id.  About ``FOUND`` of the true neighbours or more are found at
    any number of vectors: up to ``curves`` curves are used, in blocks of at least ``block``
    vectors, as :func:`window` chooses.  Grids are fitted to a sample of ``SAMPLE_ROWS`` vectors.

    Null ids, and vectors that are null, zero or hold nulls or non-finite numbers, take
    no part, nor do those of another length than the one with the smallest id.  Equal
    vectors are placed once, with their smallest ids.  Other columns are ignored.
    """
    numbers = pick(vectors, id=id_col, vector=vector_col).withColumn("vector", F.col("vector").cast("array<double>"))
    numbers = numbers.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = numbers.orderBy("id").select(F.size("vector").alias("length")).first()
    length = first.length if first else 0
    known = materialize(numbers.where(F.size("vector") == length).mapInArrow(
        _packed, f"id {numbers.schema['id'].dataType.simpleString()}, vector binary")
        .withColumn("asks", F.coalesce(queries, F.lit(False))), "vectors")
    # Equal vectors: only as many ids as an answer can name are kept, besides the query's own.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = materialize(
        known.withColumn("place", place).where(F.col("place") <= neighbours + 1).groupBy("vector")
        .agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
        .join(known.groupBy("vector").agg(F.max("asks").alias("asks")), "vector"), "distinct_vectors")
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").collect()
    if not sample:
        return known.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col),
                            F.lit(0.0).alias("score")).limit(0)
    node_type = nodes.schema["node"].dataType.simpleString()
    keys = nodes.select("node", "vector").mapInArrow(
        _curve_keys(np.array([np.frombuffer(row.vector, np.float64) for row in sample]), curves, seed),
        f"curve int, key long, node {node_type}").withColumn("one", F.lit(1))
    placed = running_sum(keys, "curve", ["key", "node"], "one", "place").select("curve", "place", "node")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    best = f"query {node_type}, node {node_type}, score double"

    size = nodes.count()
    probes = nodes.where("asks").orderBy(F.xxhash64("node", F.lit(seed))).limit(PROBES).select("node", "vector").collect()
    gaps = np.zeros((0, curves), np.int64)
    if probes:
        true = materialize(nodes.select("node", "vector").mapInArrow(_best_of_all(
            np.array([np.frombuffer(row.vector, np.float64) for row in probes]), np.array([row.node for row in probes]),
            neighbours + 1), best).withColumn("place", F.row_number().over(nearest))
            .where((F.col("place") <= neighbours + 1) & (F.col("query") != F.col("node"))).select("query", "node"), "probes")
        met = materialize(placed.join(F.broadcast(true.select("node").union(true.select("query")).distinct()), "node"),
                          "probe_places")
        apart = (true.join(met, "node").join(met.toDF("query", "curve", "at"), ["query", "curve"])
                 .groupBy("query", "node").agg(F.sort_array(F.collect_list(F.struct(
                     "curve", F.abs(F.col("place") - F.col("at")).alias("gap")))).alias("gaps")))
        gaps = np.array([row.gaps for row in apart.select("gaps.gap").toDF("gaps").collect()],
                        np.int64).reshape(-1, curves)
    used, reach = window(gaps, size, block)
    block, beside = _blocks(reach, block)
    placed = (placed.where(F.col("curve") < used)
              .select("curve", F.floor((F.col("place") - 1) / block).alias("block"), "node")
              .join(nodes.drop("ids"), "node"))
    around = F.sequence(F.greatest(F.col("block") - beside, F.lit(0)),
                        F.least(F.col("block") + beside, F.lit((size - 1) // block)))
    rows = placed.withColumn("asks", F.lit(False)).unionByName(
        placed.where("asks").withColumn("block", F.explode(around)))
    found = (rows.repartition("curve", "block").sortWithinPartitions("curve", "block", "asks", "node")
             .mapInArrow(_best_in_blocks(neighbours + 1), best)
             .groupBy("query", "node").agg(F.max("score").alias("score")))
    answers = (found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours + 1)
               .join(nodes.select("node", "ids"), "node")
               .select("query", F.explode("ids").alias("id"), "score")
               .groupBy("query").agg(F.sort_array(F.collect_list(F.struct(
                   (-F.col("score")).alias("minus"), "id"))).alias("answers")))
    asking = known.where("asks").select("vector", F.col("id").alias("query_id")).join(
        nodes.select("vector", F.col("node").alias("query")), "vector").drop("vector")
    others = F.slice(F.filter("answers", lambda a: a["id"] != F.col("query_id")), 1, neighbours)
    return (asking.join(answers, "query").select("query_id", F.posexplode(others).alias("place", "answer"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("answer.id").alias(id_col),
                    (-F.col("answer.minus")).alias("score")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, which group and travel more cheaply; negative zeros become zeros."""
    for batch in batches:
        packed = [(np.array(v, np.float64) + 0.0).tobytes() for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "vector"])


def run_nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("id") % 20 == 0)
