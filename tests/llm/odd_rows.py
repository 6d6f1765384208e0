"""Documents as they should not be: made up to test that every job has a defined result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, id string, "
          "shard string, score string, copies string, component_id string, line string")


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null ids, texts and sources, blanks, repeated rows, and columns named like results."""
    rest = (None, 7, "x", "y", "z", "u", "v", "w")
    long_text = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n ", None, None), (4, "short", "en", "b"),
            (5, "the same line of text\n\nother", "en", "b"), (5, "the same line of text\n\nother", "en", "b"),
            (6, "The Same Line of text ", "en", None), (None, "the same line of text", "en", "a"), (7, long_text, "en", "a"),
            (8, "é ü \U0001f600 ß", "de", "c"), (9, "the same line of text", None, "c")]
    return spark.createDataFrame([(*row, *rest) for row in rows], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
