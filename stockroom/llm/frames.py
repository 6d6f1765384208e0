"""Helpers shared by the corpus jobs: picking columns and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import materialize

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the given columns of ``df``, renamed: ``pick(df, id="doc_id")``.

    Columns are found by their exact spelling, the first one winning, so further
    columns of any name (``TEXT`` beside ``text``, names used inside a job) do no harm.
    """
    rows, found = numbered(df, *columns.values())
    return rows.select(*(F.col(name).alias(alias) for alias, name in zip(columns, found, strict=True)))


def numbered(df: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``df`` with its columns renamed to ``c0``, ``c1`` ..., and what ``names`` are called now.

    Work on this frame cannot meet a column of its own name; ``toDF(*df.columns)`` names
    the columns as before.
    """
    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))), [f"c{df.columns.index(n)}" for n in names]


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``ids``; null ids stay."""
    rows, (name,) = numbered(docs, id_col)
    return rows.join(materialize(ids.toDF(name).distinct(), "left_out"), name, "left_anti").select(
        *rows.columns).toDF(*docs.columns)
