"""What the stock on hand is made of, and when there was any.

Both reports work on one row per item, store and day with movements, so a hot item costs
a row per calendar day at most, however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import date_lit, month_first, prior_month_end
from stockroom.operators.movements import distinct_typed
from stockroom.plans.balances import KEY, monthly_movements, opening_levels, parse_balances, roll_forward
from stockroom.sources.tables import Tables


def stock_age_by_receipt(balances: DataFrame, lines: DataFrame, headers: DataFrame, as_of="2024-03-13") -> DataFrame:
    """How much of each holding at the month end before ``as_of`` stems from which receipt day.

    Stock leaves first in, first out, so a holding consists of the latest receipts.  Each
    day's receipts cover what later days left uncovered; what no receipt covers has no
    date.  The quantities ``Remaining`` of a holding add up to it.
    """
    end = prior_month_end(as_of)
    typed = distinct_typed(lines, headers).filter(F.col("PostingDate") <= date_lit(end))
    held = (roll_forward(parse_balances(balances), monthly_movements(typed, end), as_of)
            .groupBy(*KEY).agg(F.sum("LBKUM").alias("Held")).filter(F.col("Held") > 0))
    units = F.col("Sign") * F.col("Quantity")
    received = (typed.filter(units > 0).groupBy(*KEY, F.col("PostingDate").alias("ReceiptDate"))
                .agg(F.sum(units).alias("Received")))
    # One more receipt, older than all others and as large as the holding, covers the rest.
    unknown = held.select(*KEY, F.lit(None).cast("date").alias("ReceiptDate"), F.col("Held").alias("Received"), "Held")
    later = (Window.partitionBy(*KEY).orderBy(F.desc_nulls_last("ReceiptDate"))
             .rowsBetween(Window.unboundedPreceding, -1))
    uncovered = F.col("Held") - F.coalesce(F.sum("Received").over(later), F.lit(0))
    return (received.join(held, KEY).unionByName(unknown)
            .withColumn("Remaining", F.least("Received", uncovered)).filter(F.col("Remaining") > 0)
            .select(*KEY, "ReceiptDate", F.col("Remaining").cast("decimal(38,0)"),
                    F.date_diff(date_lit(end), "ReceiptDate").alias("AgeDays")))


def stock_availability_by_store_month(balances: DataFrame, lines: DataFrame, headers: DataFrame,
                                      as_of="2024-04-01") -> DataFrame:
    """The share of item-days with stock, per store and month, through the month end before ``as_of``.

    An item is tracked at a store from the first day after its latest balance month.  Its
    level holds from one movement to the next; these intervals are cut at month ends
    instead of being laid out day by day.
    """
    end = date_lit(prior_month_end(as_of))
    opening = opening_levels(balances).filter(F.col("Start") <= end)
    moved = (distinct_typed(lines, headers).filter(F.col("PostingDate") <= end)
             .groupBy(*KEY, F.col("PostingDate").alias("Day")).agg(F.sum(F.col("Sign") * F.col("Quantity")).alias("Change")))
    changes = (moved.join(opening.select(*KEY, "Start"), KEY).filter(F.col("Day") >= F.col("Start"))
               .select(*KEY, "Day", "Change")
               .unionByName(opening.select(*KEY, F.col("Start").alias("Day"), F.col("Opening").alias("Change")))
               .groupBy(*KEY, "Day").agg(F.sum("Change").alias("Change")))
    days = Window.partitionBy(*KEY).orderBy("Day")
    levels = changes.select(
        "Warehouse", "Day", F.sum("Change").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("Level"),
        F.coalesce(F.date_sub(F.lead("Day").over(days), 1), end).alias("Last"))
    months = levels.withColumn("Month", F.explode(F.sequence(
        month_first("Day"), month_first("Last"), F.expr("INTERVAL 1 MONTH"))))
    length = F.date_diff(F.least("Last", F.last_day("Month")), F.greatest("Day", "Month")) + 1
    return (months.groupBy("Warehouse", "Month")
            .agg(F.sum(length).alias("ItemDays"), F.sum(F.when(F.col("Level") <= 0, length).otherwise(0)).alias("OutDays"))
            .withColumn("Availability", 1 - F.col("OutDays") / F.col("ItemDays")))


def run_stock_age_by_receipt(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    t = Tables(spark, tables)
    return stock_age_by_receipt(t.balances, t.movement_lines, t.movement_headers, as_of)


def run_stock_availability_by_store_month(spark: SparkSession, tables: str, as_of="2024-04-01") -> DataFrame:
    t = Tables(spark, tables)
    return stock_availability_by_store_month(t.balances, t.movement_lines, t.movement_headers, as_of)
