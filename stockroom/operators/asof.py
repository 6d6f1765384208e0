"""As-of lookup: for each query (key, date), the latest point (key, date) at or before it.

Spark has no as-of join.  A range join on ``point_date <= query_date`` would
pair every query with every earlier point of its key.  Instead points and
queries are unioned into one sequence per key, ordered by date with points
before queries on the same day, and the last point seen is carried forward
with ``last(..., ignorenulls)`` over a running frame.  Callers pass *distinct*
query (key, date) pairs, so a window partition holds at most the key's distinct
days - bounded by the calendar however hot the key is - and join the answer
back to their rows on (key, date).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_lookup(points: DataFrame, queries: DataFrame, keys: Sequence[str], date_col: str,
                 value_cols: Sequence[str]) -> DataFrame:
    """Return ``queries`` (keys + date_col, distinct) with the value columns of the
    latest point whose date is on or before the query date; NULL when none."""
    payload = F.struct(*[F.col(c) for c in value_cols])
    pts = points.select(*keys, date_col, payload.alias("__v"), F.lit(0).alias("__q"))
    qs = (queries.select(*keys, date_col).distinct()
          .select(*keys, date_col, F.lit(None).cast(pts.schema["__v"].dataType).alias("__v"),
                  F.lit(1).alias("__q")))
    w = (Window.partitionBy(*keys).orderBy(F.col(date_col), F.col("__q"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = pts.unionByName(qs).withColumn("__last", F.last("__v", ignorenulls=True).over(w))
    return (carried.filter(F.col("__q") == 1)
            .select(*keys, date_col, *[F.col("__last")[c].alias(c) for c in value_cols]))
