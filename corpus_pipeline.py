"""Preparing a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Every stage takes the documents that the one before it kept.  Stages written to
Parquet and read again can be rerun one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.decontamination import find_passages
from stockroom.llm.frames import numbered, without_ids
from stockroom.llm.labelled import id_remainder
from stockroom.llm.mixing import mix_sources
from stockroom.llm.near_duplicates import link_near_duplicates
from stockroom.llm.sharding import with_shard
from stockroom.llm.toxicity import HELD_OUT, TOXIC_SCORE, fit_toxicity, toxicity_of
from stockroom.operators.sizing import rows_numbered
from stockroom.session import materialize

ROW_NUMBERS = 1_000_000  # words of 64 that are broadcast rather than have whole documents shuffled to them


def with_rows(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``docs`` as :func:`numbered` gives it, with a number for each ``row``, written so that it stays."""
    rows, found = numbered(docs, *names)
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()), "rows"), found


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject; null and empty texts stay."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_toxicity(docs, labels, id_remainder(3) != HELD_OUT)
    rows, (text,) = numbered(docs, "text")
    return rows.where(toxicity_of(F.col(text), model) < TOXIC_SCORE).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, or one
    without an id if none has any.

    Texts without words stay.  Rows that repeat an id are documents of their own, so one
    of several equal rows stays.
    """
    rows, (name, text) = with_rows(docs, "doc_id", "text")
    first = (link_near_duplicates(rows, "row", text).join(rows.select("row", name), "row")
             .groupBy("component_id").agg(F.min(F.struct(F.col(name).isNull(), name, "row")).alias("first"))
             .select("first.row"))
    return rows_numbered(rows, "row", first, ROW_NUMBERS).drop("row").toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that contain no benchmark passage, with or without an id."""
    rows, (text,) = with_rows(docs, "text")
    found = find_passages(rows, spark.read.parquet(f"{tables}/benchmark.parquet"), id_col="row", text_col=text)
    return without_ids(rows, found.select("row"), "row").drop("row").toDF(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as the mix of sources takes each row, with or without an id."""
    rows, (name, text, source) = with_rows(docs, "doc_id", "text", "source")
    copies = mix_sources(rows, name, text, source, row_col="row").where("copies > 0").select(
        "row", F.col("copies").cast("int").alias("copies"))
    copies = materialize(copies, "copies")
    most = copies.agg(F.max("copies")).first()[0] or 0
    taken = [rows_numbered(rows, "row", copies.where(F.col("copies") >= time).select("row"), ROW_NUMBERS)
             for time in range(1, most + 1)]
    return reduce(DataFrame.union, taken, rows.limit(0)).drop("row").toDF(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their ``shard``, shards having nearly equal bytes."""
    return with_shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_source),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing and reading again between them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
