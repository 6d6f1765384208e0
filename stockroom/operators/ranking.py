"""Top-1 per key.

``row_number() == 1`` over a key window is planned by Spark as a
``WindowGroupLimit``: every map task keeps only its best row per key before
the shuffle, so a hot key sends one row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``order`` should end in enough payload columns that ties are broken on
    data rather than at random, so reruns return the same rows.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def latest_per_key(df: DataFrame, keys: Sequence[str], date_col: str,
                   tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Newest row per key by ``date_col`` (NULL dates last), ties by ``tiebreak``."""
    return first_per_key(df, keys, [F.col(date_col).desc_nulls_last(), *tiebreak])


def top_n_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int,
                  rank_col: str = "Rank") -> DataFrame:
    """The first ``n`` rows per key, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
