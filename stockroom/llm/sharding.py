"""Sharding documents into files of nearly equal size."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.frames import numbered, pick
from stockroom.operators.sequences import running_sum
from stockroom.session import materialize

SHARDS = 8
BUNDLES = 8192


def longest_first(sizes: list[tuple[int, tuple]], shards: int) -> dict[tuple, int]:
    """Each item's shard when the largest item left always goes to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _sharded(rows: DataFrame, groups: DataFrame, shards: int, bundles: int) -> DataFrame:
    """``rows`` with the ``shard`` of their ``group``, given the ``size`` of every group."""
    groups = materialize(groups.groupBy("group").agg(F.sum("size").alias("size")), "shard_groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large, bundle = F.col("size") * bundles > total, F.pmod("group", F.lit(bundles))
    items = (groups.groupBy(large.alias("alone"), F.when(large, F.col("group")).otherwise(bundle).alias("item"))
             .agg(F.sum("size").alias("size")).collect())
    placed = longest_first([(r.size, (r.alone, r.item)) for r in items], shards)
    schedule = rows.sparkSession.createDataFrame(
        [(alone, item, shard) for (alone, item), shard in placed.items()], "alone boolean, item long, shard int")
    alone = schedule.where("alone").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    bundled = schedule.where("not alone").select(F.col("item").alias("bundle"), F.col("shard").alias("joint"))
    return (rows.withColumn("bundle", bundle)
            .join(F.broadcast(alone), "group", "left").join(F.broadcast(bundled), "bundle", "left")
            .withColumn("shard", F.coalesce("own", "joint")).drop("group", "bundle", "own", "joint"))


def _size(text: Column) -> Column:
    return (F.octet_length(text) + 1).cast("long")


def shard_by_size(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """Put documents into ``shards`` of nearly equal bytes, equal texts together.

    Groups of equal texts are scheduled by longest processing time: largest
    first, each to the least loaded shard.  Groups larger than 1 / ``bundles`` of
    all bytes, of which there are fewer than ``bundles``, are scheduled one by
    one; smaller ones are hashed into ``bundles`` bundles, which are scheduled
    like groups.  So the schedule has at most 2 * ``bundles`` items at any input size.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus one, as of
    a line), ``text_crc32``, ``shard`` and ``slot`` (the place in the shard, from
    0, by id).  A null text counts as an empty one; null ids and repeated rows
    are placed like others.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(pick(docs, id=id_col, text=text_col).select(
        "id", _size(text).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")),
        "shard_sizes")
    sharded = _sharded(sized, sized, shards, bundles).withColumn("one", F.lit(1))
    return running_sum(sharded, "shard", ["id", "text_crc32"], "one", "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))


def with_shard(docs: DataFrame, text_col: str = "text", shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """``docs`` with the ``shard`` that :func:`shard_by_size` gives each row, texts staying where
    they are.  A column of that name is replaced."""
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "shard"))
    rows, (name,) = numbered(docs, text_col)
    text = F.coalesce(name, F.lit(""))
    rows = rows.withColumn("group", F.xxhash64(text))
    return _sharded(rows, rows.select("group", _size(text).alias("size")), shards, bundles).toDF(
        *docs.columns, "shard")


def run_sharding(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, shards balanced by bytes."""
    return shard_by_size(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
