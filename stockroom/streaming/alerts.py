"""Alerts on point-of-sale lines that arrive after their week was reported.

The weekly sales feed for a week runs once the week is over.  The stream
treats a week as reported as soon as an earlier micro-batch carried a line
dated after that week's Sunday.  A line arriving later for such a week would
be missing from the feed already delivered, so it is raised as an alert with
the date up to which sales had been seen.

The only state is that one date per batch, kept next to the output as
``<output>/_seen/batch_id=<n>``; a replayed batch recomputes the same alerts
from the previous batch's date and overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.dates import pos_date, week_start
from stockroom.streaming.runner import batch_path, path_exists, start_batches


def late_sales_alerts(pos_stream: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Start the alerting stream; alerts land in ``<output>/alerts/batch_id=<n>``."""
    seen_root = f"{output}/_seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = batch_path(seen_root, batch_id - 1)
        if batch_id > 0 and path_exists(spark, prev):
            seen = spark.read.parquet(prev)
        else:
            seen = spark.createDataFrame([(None,)], "SeenUntil date")
        lines = (batch.withColumn("Day", pos_date("CreateDate"))
                 .withColumn("Week", week_start("Day"))
                 .withColumn("WeekEnd", F.date_add("Week", 6)))
        alerts = (lines.crossJoin(F.broadcast(seen))
                  .filter(F.col("SeenUntil").isNotNull() & (F.col("WeekEnd") < F.col("SeenUntil")))
                  .select("Company", F.trim("Warehouse").alias("Warehouse"), "CreateDate", "InvoiceNumber",
                          "ItemNumber", "InvoiceType", "LocalAmount", "Week", "SeenUntil",
                          F.lit(batch_id).cast("long").alias("ArrivedInBatch")))
        alerts.write.mode("overwrite").parquet(batch_path(f"{output}/alerts", batch_id))
        new_seen = (lines.agg(F.max("Day").alias("d")).crossJoin(seen)
                    .select(F.greatest("d", "SeenUntil").alias("SeenUntil")))
        new_seen.write.mode("overwrite").parquet(batch_path(seen_root, batch_id))

    return start_batches(pos_stream, checkpoint, handle, "append")
