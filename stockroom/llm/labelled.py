"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.frames import pick


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, use: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents.

    ``use`` is a condition on the column ``id`` that labels must meet.  The choice depends
    on ids alone, so reruns agree.  Null ids and labels and empty texts are left out.
    """
    chosen = (pick(labels, id=id_col, label=label_col).where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
              .where(use if use is not None else F.lit(True)).orderBy(F.xxhash64("id"), "id").limit(rows))
    return (pick(docs, id=id_col, text=text_col).where(F.length("text") > 0)
            .join(F.broadcast(chosen), "id").select("text", F.col("label").cast("int").alias("label")))


def id_remainder(parts: int) -> Column:
    """The remainder that splits ids into fitting and held-out rows."""
    return F.crc32(F.col("id").cast("string")) % parts
