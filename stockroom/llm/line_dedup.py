"""Dropping lines that many documents share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import pick
from stockroom.session import materialize

MIN_CHARS = 10
MIN_DOCS = 2


def _line_keys(min_chars: int):
    """Hashes of the normalised lines of each text, with their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, text in enumerate(batch.column("text")):
                for place, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    key = line.strip().lower()  # bytes: ASCII white space and letters only
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        rows.append(row)
                        places.append(place)
                        hashes.append(hashlib.blake2b(key, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int32())),
                 batch.column("text_hash").take(pa.array(rows, pa.int32())),
                 pa.array(places, pa.int32()), pa.array(hashes, pa.binary())],
                names=["id", "text_hash", "place", "line"])

    return run


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at both ends and without ASCII case;
    only those of at least ``min_chars`` characters count.  The document with the
    smallest id keeps a shared line, all others lose every copy of it.

    Returns one row per input row: the id, ``text`` (what is left), ``n_lines``
    (before dropping) and ``n_dropped``.  A null or empty text is one empty line.
    Rows with a null id keep all lines and are not counted; rows that repeat an
    id are one document.  Other columns are ignored.
    """
    docs = pick(docs, id=id_col, text=text_col).withColumn(
        "text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    id_type = docs.schema["id"].dataType.simpleString()
    lines = materialize(
        docs.where(F.col("id").isNotNull()).mapInArrow(
            _line_keys(min_chars), f"id {id_type}, text_hash long, place int, line binary"), "line_keys")
    # Two different ids show in the extremes alone, which combine before the shuffle.
    enough = (F.min("id") != F.max("id")) if min_docs == 2 else F.count_distinct("id") >= min_docs
    shared = (lines.groupBy("line").agg(F.min("id").alias("keeper"), enough.alias("shared"))
              .where("shared").drop("shared"))
    dropped = (lines.join(shared, "line").where(F.col("id") != F.col("keeper"))
               .groupBy("id", "text_hash").agg(F.collect_set("place").alias("dropped")))
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    return (docs.join(dropped, ["id", "text_hash"], "left")
            .withColumn("lines", split)
            .withColumn("kept", F.when(F.col("dropped").isNotNull(), F.array_except(
                F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))))
            .select(
                F.col("id").alias(id_col),
                F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
                    F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")).alias("text"),
                F.size("lines").cast("long").alias("n_lines"),
                F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")
                .alias("n_dropped")))


def run_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Line counts and a digest of what is left of every document."""
    return drop_shared_lines(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
