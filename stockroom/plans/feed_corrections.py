"""Corrections of feeds that were delivered before late data arrived."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.sources.delimited import delimited_line, write_delimited


def feed_corrections(delivered: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """What to withdraw from and add to each delivered feed so that it becomes the current one.

    Rows are compared as the text lines of the feed, repeats included: every line counts
    for the current run and against the delivered one, in a single sum.  Columns: Feed,
    Line, Change (``withdrawn`` or ``added``) and Copies.
    """
    lines = None
    for feeds, sign in ((delivered, -1), (current, 1)):
        for name, feed in feeds.items():
            part = feed.select(F.lit(name).alias("Feed"), delimited_line(feed.columns).alias("Line"), F.lit(sign).alias("n"))
            lines = part if lines is None else lines.unionByName(part)
    return (lines.groupBy("Feed", "Line").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
            .select("Feed", "Line", F.when(F.col("n") < 0, "withdrawn").otherwise("added").alias("Change"),
                    F.abs("n").alias("Copies")))


def write_corrections(corrections: DataFrame, feeds: Mapping[str, DataFrame], path: str) -> None:
    """Export the withdrawn and the added lines of each feed to ``path/<feed>/<change>``, each
    line as often as it has copies, below the feed's header."""
    for name, feed in feeds.items():
        for change in ("withdrawn", "added"):
            lines = (corrections.filter((F.col("Feed") == name) & (F.col("Change") == change))
                     .select("Line", F.explode(F.sequence(F.lit(1), F.col("Copies")))).select(
                         F.col("Line").alias("\t".join(feed.columns))))
            write_delimited(lines, f"{path}/{name}/{change}")
