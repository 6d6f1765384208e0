"""Running totals over a global order, without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here rows are range-partitioned on the full sort key (value descending, then
the tie-break columns) - Spark's own sampled range partitioning, which also
splits long runs of equal values - and the assignment is written to the shared
checkpoint folder so that partition totals and running sums see the same
split.  Each partition's offset is the sum of the partitions before it (at most
as many rows as partitions), and the running sum is finished inside each
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize


def running_share(df: DataFrame, value_col: str, tiebreak: Sequence[Column],
                  partitions: int | None = None) -> DataFrame:
    """Add ``Running`` (sum of ``value_col`` over rows ordered by value descending,
    then ``tiebreak``, up to and including each row) and ``Total``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(value_col).desc(), *tiebreak]
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("__p", F.spark_partition_id()),
                         "running_share")
    totals = ranged.groupBy("__p").agg(F.sum(value_col).alias("__pt"))
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__pt").over(
        Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("__pt")
    total = totals.agg(F.sum("__pt").alias("Total"))
    w = Window.partitionBy("__p").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(offsets), "__p").crossJoin(F.broadcast(total))
            .withColumn("Running", F.col("__off") + F.sum(value_col).over(w))
            .drop("__p", "__off"))


def running_sum(df: DataFrame, group: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` up to and
    including each row, in the order of the columns ``order``.

    No group has to fit into one task: rows are range-partitioned on group and
    order, the split is written to the shared checkpoint folder, and each
    partition adds the totals of those before it.  ``group`` must not be null.
    """
    split = materialize(
        df.repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "running_sum")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (split.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
               .select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    here = (Window.partitionBy(group, "_part").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (split.join(offsets, [group, "_part"])
            .withColumn(name, F.col("_before") + F.sum(value).over(here)).drop("_part", "_before"))
