"""Merkle manifests: digests that prove which records a dataset holds.

The records of each group are the leaves of a tree, in the order of their ids, and the
roots of all groups are the leaves of one more tree.  Only every second level is
written.  A proof needs the levels between as well; they are computed again from the
stored nodes below them, one aligned block at a time, and not kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.frames import numbered
from stockroom.session import materialize

FAN = 16  # children of a node
BLOCK = FAN * FAN  # stored nodes below one stored node
SIBLINGS = "array<struct<before string, after string>>"


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value with its length in bytes, so that no two records read alike."""
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
        for c in columns)), 256)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


def _parents(nodes: Column) -> Column:
    """The digests of every ``FAN`` consecutive nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FAN + 1, F.lit(FAN)), ""), 256))


def _beside(nodes: Column, at: Column) -> Column:
    """The siblings of node ``at`` (from 0): those before and those after it in its run."""
    place = at % FAN
    return F.struct(F.array_join(F.slice(nodes, at - place + 1, place), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, FAN - 1 - place), "").alias("after"))


def _placed(leaves: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``place``, from 0 in each ``tree``, and ``leaves``, their number.

    Rows are range-partitioned and written, so a tree of any size is numbered by many tasks.
    """
    split = materialize(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("part", F.spark_partition_id()).withColumn("number", F.monotonically_increasing_id()), "leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (split.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
             .select("tree", "part", F.sum("rows").over(tree).alias("leaves"),
                     (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (split.join(parts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift"))
            .drop("part", "number", "shift"))


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of a stored level by blocks of ``BLOCK``, with the nodes between this level and the next.

    ``steps`` says how many levels (0 to 2) a tree still has above this one.
    """
    height = sum((F.when(F.col("leaves") > FAN ** k, 1).otherwise(0) for k in range(15)), F.lit(0))
    return (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.first("leaves").alias("leaves"),
                 F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
            .withColumn("steps", F.greatest(F.lit(0), F.least(F.lit(2), height - level))))


def _top(blocks: DataFrame) -> DataFrame:
    """The node above each block, as nodes of the next stored level."""
    parents = blocks.withColumn("parents", _parents(F.col("nodes.digest")))
    return parents.select(
        "tree", "leaves", F.col("block").alias("place"),
        F.when(F.col("steps") == 0, F.col("nodes")[0]["digest"]).when(F.col("steps") == 1, F.col("parents")[0])
        .otherwise(_parents(F.col("parents"))[0]).alias("digest"), F.lit(None).cast("int").alias("row"))


def _stored_levels(leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every second level from the leaves up, each written as a table, and the
    root of every tree (``tree``, ``digest``)."""
    levels = [materialize(_blocks(leaves, 0), name)]
    most = levels[0].agg(F.max("leaves")).first()[0] or 0
    while most > BLOCK ** len(levels):
        levels.append(materialize(_blocks(_top(levels[-1]), 2 * len(levels)), name))
    return levels, _top(levels[-1]).select("tree", "digest")


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row`` and ``proof`` of every leaf, with the columns of ``above``.

    ``above`` has one row per ``tree``; its ``proof`` goes on where the tree ends.
    """
    carried = [c for c in above.columns if c not in ("tree", "proof")]
    paths = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        here = (blocks.join(paths, ["tree", "block"]).withColumn("digests", F.col("nodes.digest"))
                .withColumn("parents", _parents(F.col("digests"))))
        nodes = here.select("tree", "steps", "digests", "parents", "proof", *carried,
                            F.posexplode("nodes").alias("at", "node"))
        beside = F.array(_beside(F.col("digests"), F.col("at")),
                         _beside(F.col("parents"), F.floor(F.col("at") / FAN).cast("int")))
        paths = nodes.select("tree", F.col("node.place").alias("block"), F.col("node.row").alias("row"), *carried,
                             F.concat(F.slice(beside, F.lit(1), F.col("steps")), "proof").alias("proof"))
    return paths.drop("tree", "block")


def prove_records(records: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """Every record with the root of its group, the root of all and a proof that it is in them.

    ``leaf_col`` holds the records' digests.  Within a group records are ordered by id (null
    first, equal ids by digest), groups by their text in UTF-8 (null first).  While a tree has
    several nodes, every 16 consecutive ones are hashed to one.

    Returns the columns of ``records`` and ``subroot``, ``root`` and ``proof``: for each level the
    siblings ``before`` and ``after`` the node.  ``folded(leaf, proof)`` gives the root again.
    No records give no rows.
    """
    rows, (group, key, leaf) = numbered(records, group_col, id_col, leaf_col)
    # Written before it is sorted, since drawing the splitters reads everything once more.
    leaves = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")), "merkle_leaves")
    levels, subroots = _stored_levels(_placed(leaves, [F.col("key"), F.col("digest")]).drop("key"), "merkle_records")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                             F.struct("tree", "digest").alias("row"))
    top_levels, root = _stored_levels(_placed(groups, [F.col("key")]).drop("key"), "merkle_groups")
    whole = root.select("tree", F.col("digest").alias("root"), F.array().cast(SIBLINGS).alias("proof"))
    above = materialize(_proofs(top_levels, whole).select(
        "row.tree", F.col("row.digest").alias("subroot"), "root", "proof"), "merkle_roots")
    names = [f"c{len(rows.columns) + i}" for i in range(3)]
    return (_proofs(levels, above).select("row.*", *(F.col(c).alias(n) for c, n in zip(
        ("subroot", "root", "proof"), names, strict=True))).toDF(*records.columns, "subroot", "root", "proof"))
