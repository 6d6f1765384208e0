"""Mixing sources of documents to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.frames import WORD, pick
from stockroom.operators.sequences import running_sum
from stockroom.session import materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17


def symbol_quality(text: Column) -> Column:
    """Quality weight of a text, 0.05 to 1: texts full of markup and symbols weigh less."""
    symbols = F.regexp_count(text, F.lit(r"[#$%&*|!<>{}\\]"))
    return F.greatest(F.lit(0.05), 1.0 - 5.0 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in ascending order, null last, take the ``weights`` in turn and share the sum
    of all sizes by weight; no target exceeds ``max_epochs`` times its source's size,
    and what that leaves is shared by weight among the others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    # The sources that reach their limit first are those with the least limit per
    # weight; the level at which the rest fill up is the largest one met in that order.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_epochs)
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("limit").cast("double"),
                                                     F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                quality: Column | None = None, row_col: str | None = None) -> DataFrame:
    """How many times the mix takes each document, so that sources meet their targets in words.

    A source first gives as many complete epochs as its target holds.  The rest
    is a weighted sample without replacement (Efraimidis and Spirakis): each
    document draws an exponential key divided by its quality weight, and the
    smallest keys are taken until their words come nearest to the rest.
    ``quality`` is a column over ``text`` and defaults to :func:`symbol_quality`.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (``copies`` times ``size``).  Null and
    empty texts have no words and are taken with the epochs; null sources form a
    source of their own, the last one.  Keys depend on ids and ``seed``, so reruns
    agree; repeated rows draw the same key.  ``row_col`` names a column that tells such rows
    apart; it is returned as ``row``.  Other columns are ignored.
    """
    row = {"row": row_col} if row_col else {}
    draw = (F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit((1 << 53) - 1)) + 0.5) / float(1 << 53)
    words = materialize(pick(docs, id=id_col, text=text_col, source=source_col, **row).select(
        *row, "id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(draw) / F.coalesce(quality if quality is not None else symbol_quality(F.col("text")), F.lit(1.0)))
        .alias("key")), "mix_sizes")
    targets = source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = (targets.withColumn("source_no", F.xxhash64("source", F.col("source").isNull()))
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(1))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "source_name"))
    joined = words.join(targets, words["source"].eqNullSafe(targets["source_name"])).drop("source", "source_name")
    drawn = running_sum(joined, "source_no", ["key", "id", *row], "size", "words")
    sampled = (F.col("size") > 0) & (F.col("words") - F.col("size") / 2 <= F.col("rest")) & (F.col("rest") > 0)
    return (drawn.withColumn("copies", F.col("epochs") + sampled.cast("long"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), *row))


def run_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a 5:2:1 mix takes from every document."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).drop("copies")
