"""Keeping one of several documents with equal texts, found by sorting the texts.

Texts are range-partitioned by sampled splitters and sorted on disk within each
partition, which places equal ones next to each other.  One pass compares every text
in full with its neighbour.  Ids are part of the order, so the copies of a very
common text are spread over as many partitions as they fill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.session import materialize

START = 32  # bytes of a text that splitters hold, before its digest


def _comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as bytes without ASCII case, with their first bytes and their digest."""
    for batch in batches:
        texts = [(text or "").encode().lower() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([text[:START] for text in texts], pa.binary()),
             pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()), pa.array(texts, pa.binary())],
            names=["id", "start", "digest", "text"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every row of a sorted partition, whether its text ``begins`` a run of equal ones and
    whether it is ``alone`` in it.

    The first and the last row are never called alone: their run may reach into the
    partition beside.
    """
    text, held, opening = None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        begins = np.ones(len(texts), bool)
        begins[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        begins[0] = texts[0].as_py() != text
        text = texts[-1].as_py()
        rows = pa.table({name: batch.column(name) for name in ("id", "digest", "part")} | {"begins": begins})
        if held is not None:
            rows = pa.concat_tables([held, rows])
        begins = rows.column("begins").to_numpy()
        alone = begins[:-1] & begins[1:]
        if opening and len(alone):
            alone[0], opening = False, False
        held = rows.slice(len(rows) - 1)
        yield from rows.slice(0, len(rows) - 1).append_column("alone", pa.array(alone)).combine_chunks().to_batches()
    if held is not None:
        yield from held.append_column("alone", pa.array([False])).to_batches()


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep_largest: bool = False) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays.

    Texts are equal if they are identical but for ASCII case; null counts as empty.  The
    row with the smallest id stays, or the one with the largest if ``keep_largest``; rows
    without an id stay only if no row of their group has one.  Of rows that repeat an id
    and a text, one stays.

    Returns one row per input row: the id, ``keep_id`` (of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without ASCII case).
    Other columns are ignored.
    """
    docs = pick(docs, id=id_col, text=text_col)
    id_type = docs.schema["id"].dataType.simpleString()
    order = F.desc_nulls_last("id") if keep_largest else F.asc_nulls_last("id")
    texts = docs.mapInArrow(_comparable, f"id {id_type}, start binary, digest string, text binary")
    rows = materialize(
        texts.repartitionByRange("start", "digest", order).sortWithinPartitions("start", "digest", "text", order)
        .select("id", "digest", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(_compare_neighbours, f"id {id_type}, digest string, part int, begins boolean, alone boolean"),
        "sorted_texts")
    # A group may fill many partitions.  Each of them gives one row, and takes one back.
    repeated = rows.where(~F.col("alone"))
    pieces = repeated.groupBy("digest", "part").agg(F.count("*").alias("rows"),
                                                    F.max(F.when(F.col("begins"), F.col("id"))).alias("first_id"))
    groups = pieces.groupBy("digest").agg(F.sum("rows").alias("group_size"),
                                          F.min(F.struct("part", "first_id")).alias("first"))
    found = (repeated.join(pieces.select("digest", "part").join(groups, "digest"), ["digest", "part"])
             .select("id", F.col("first.first_id").alias("keep_id"), "group_size",
                     (F.col("begins") & (F.col("part") == F.col("first.part"))).alias("kept"), "digest"))
    single = rows.where("alone").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                        F.lit(True).alias("kept"), "digest")
    return found.union(single).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})


def run_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of equal texts, of which the newest one, with the largest id, stays."""
    return group_equal_texts(spark.read.parquet(f"{tables}/documents.parquet"), keep_largest=True)
