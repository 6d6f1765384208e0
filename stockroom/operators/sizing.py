"""Broadcasting only what is proven small, bounding the rows of a task, and picking rows without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize

BROADCAST_ROWS = 100_000
TASK_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else as is.

    The check counts at most ``max_rows + 1`` rows, so it costs a bounded scan;
    a larger side is left to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_tasks(df: DataFrame) -> int | None:
    """How many tasks the rows of ``df`` need so that each gets about ``TASK_ROWS``; None if one per core is enough.

    Spark sizes shuffled tasks by compressed bytes, and wide rows of short texts take many times that in memory.
    """
    rows = df.count()
    return -(-rows // TASK_ROWS) if rows > TASK_ROWS * df.sparkSession.sparkContext.defaultParallelism else None


def rows_numbered(df: DataFrame, name: str, numbers: DataFrame, max_rows: int) -> DataFrame:
    """The rows of ``df`` whose whole number ``name`` is in the one column of ``numbers``.

    Numbers are packed as bits, 64 neighbours in a word, so that many of them can be
    broadcast and wide rows stay where they are.  More than ``max_rows`` words are joined normally.
    """
    packed = numbers.toDF("number").groupBy(F.expr("shiftright(number, 6)").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(number & 63 as int)))").alias("_bits"))
    packed = broadcast_if_small(materialize(packed, "packed_numbers"), max_rows)
    return (df.withColumn("_word", F.shiftright(name, 6)).join(packed, "_word")
            .where(F.expr(f"shiftright(_bits, cast(`{name}` & 63 as int)) & 1 = 1")).select(*df.columns))


def rows_that_may_have(df: DataFrame, name: str, ids: DataFrame, max_rows: int) -> DataFrame:
    """The rows of ``df`` whose ``name`` is in the one column of distinct ``ids``, and perhaps an eighth of the others.

    Up to ``max_rows`` ids are compared exactly.  More are hashed to numbers, so that
    the rows of ``df``, which may be long texts, need no shuffle.
    """
    known = ids.count()
    if known <= max_rows:
        return df.join(F.broadcast(ids.toDF(name)), name, "left_semi").select(*df.columns)

    def slot(column: str):
        return F.pmod(F.xxhash64(column), F.lit(8 * known))

    return rows_numbered(df.withColumn("_slot", slot(name)), "_slot", ids.select(slot(ids.columns[0])), max_rows).drop("_slot")
