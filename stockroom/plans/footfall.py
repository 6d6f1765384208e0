"""Door-counter jobs: the weekly footfall feed, daily visitors, profiles and quality.

A reading's trimmed ``ShopNo`` is a store code, matched to every active shop
whose code contains it (``stockroom.operators.stores``).  Readings are first
summed per (code, day[, hour]) - combined map-side - and only those sums are
joined to the shops, so the join's input grows with codes and days, not with
readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import feed_date, last_week, pos_date, timestamp_ntz_lit, week_start
from stockroom.operators.stores import shop_code_map
from stockroom.plans.sales import invoices
from stockroom.session import materialize, scratch_dir
from stockroom.sources.delimited import write_delimited
from stockroom.sources.tables import Tables

OPENING_HOUR = 8
FOOTFALL_COUNTRY = "VietNam"


def _readings(footfall: DataFrame, from_hour: int | None = OPENING_HOUR) -> DataFrame:
    r = footfall.select(F.trim("ShopNo").alias("Code"), "TrafficDate", "InCount")
    if from_hour is not None:
        r = r.filter(F.hour("TrafficDate") >= from_hour)
    return r


def _per_code(readings: DataFrame, *extra) -> DataFrame:
    return (readings.groupBy("Code", F.to_date("TrafficDate").alias("Day"), *extra)
            .agg(F.sum("InCount").alias("Visitors"), F.count(F.lit(1)).alias("Readings")))


def _to_shops(per_code: DataFrame, stores: DataFrame, keys) -> DataFrame:
    shops = shop_code_map(stores)
    return (per_code.join(shops, "Code")
            .groupBy("ShopNo", *keys)
            .agg(F.sum("Visitors").alias("Visitors"), F.sum("Readings").alias("Readings")))


def daily_visitors(footfall: DataFrame, stores: DataFrame, from_hour: int | None = OPENING_HOUR) -> DataFrame:
    """Visitors (InCount sum, NULL skipped) and matched readings per (ShopNo as stored, Day)."""
    return (_to_shops(_per_code(_readings(footfall, from_hour)), stores, ["Day"])
            .select("ShopNo", "Day", F.col("Visitors").cast("bigint").alias("Visitors"),
                    F.col("Readings").cast("bigint").alias("Readings")))


def weekly_footfall_feed(footfall: DataFrame, stores: DataFrame, as_of="2024-03-13",
                         country: str = FOOTFALL_COUNTRY) -> DataFrame:
    """Last week's door counts from opening hour on, per day and shop.

    The week's bounds are timestamp literals, so the scan reads only that week.
    """
    monday, sunday = last_week(as_of)
    lo = dt.datetime.combine(monday, dt.time())
    hi = dt.datetime.combine(sunday + dt.timedelta(days=1), dt.time())
    week = footfall.filter((F.col("TrafficDate") >= timestamp_ntz_lit(lo))
                           & (F.col("TrafficDate") < timestamp_ntz_lit(hi)))
    daily = daily_visitors(week, stores)
    return daily.select(F.lit(country).alias("Country"), feed_date("Day", "yyyy-MM-dd").alias("Date"),
                        F.col("ShopNo").alias("LocationCode"),
                        F.col("Visitors").cast("bigint").alias("Incoming"))


def footfall_hourly_profile(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Average visitors per shop, weekday (1 = Monday) and hour over the whole period.

    Days counts the dates of that weekday between the table's first and last
    reading date; the calendar is generated from a one-row aggregate.
    """
    readings = _readings(footfall, None).filter(F.col("InCount").isNotNull())
    per = (readings.groupBy("Code", F.dayofweek("TrafficDate").alias("__dow"),
                            F.hour("TrafficDate").alias("Hour"))
           .agg(F.sum("InCount").alias("Visitors"), F.count(F.lit(1)).alias("Readings")))
    shops = (per.join(shop_code_map(stores), "Code")
             .groupBy("ShopNo", "__dow", "Hour").agg(F.sum("Visitors").alias("Visitors")))
    span = footfall.agg(F.min(F.to_date("TrafficDate")).alias("lo"), F.max(F.to_date("TrafficDate")).alias("hi"))
    days = (span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
            .groupBy(F.dayofweek("d").alias("__dow")).agg(F.count(F.lit(1)).alias("Days")))
    weekday = ((F.col("__dow") + 5) % 7 + 1).cast("int")
    return (shops.join(F.broadcast(days), "__dow")
            .select("ShopNo", weekday.alias("Weekday"), F.col("Hour").cast("int").alias("Hour"),
                    F.col("Visitors").cast("bigint").alias("Visitors"), F.col("Days").cast("bigint").alias("Days"),
                    (F.col("Visitors") / F.col("Days")).cast("double").alias("AvgVisitors")))


def footfall_reading_quality(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Per trimmed code: readings, unknown code flag, NULL and negative counts,
    readings before opening and repeated readings."""
    r = _readings(footfall, None)
    matched = shop_code_map(stores).select("Code").distinct().withColumn("__m", F.lit(1))
    per = (r.groupBy("Code")
           .agg(F.count(F.lit(1)).alias("Readings"),
                F.count(F.when(F.col("InCount").isNull(), 1)).alias("NullCounts"),
                F.count(F.when(F.col("InCount") < 0, 1)).alias("Negative"),
                F.count(F.when(F.hour("TrafficDate") < OPENING_HOUR, 1)).alias("BeforeOpen")))
    distinct_rows = r.distinct().groupBy("Code").agg(F.count(F.lit(1)).alias("__d"))
    return (per.join(distinct_rows, per["Code"].eqNullSafe(distinct_rows["Code"]))
            .drop(distinct_rows["Code"])
            .join(matched, "Code", "left")
            .select(F.col("Code").alias("ShopNo"), "Readings",
                    F.when(F.col("__m").isNull(), 1).otherwise(0).cast("int").alias("Unmatched"),
                    "NullCounts", "Negative", "BeforeOpen",
                    (F.col("Readings") - F.col("__d")).alias("Repeats")))


def footfall_anomaly_days(footfall: DataFrame, stores: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Shop-days far from the shop's usual visitors for that weekday (robust z-score).

    Median and median absolute deviation are exact per (shop, weekday); a
    group holds one value per calendar day.
    """
    daily = daily_visitors(footfall, stores).filter(F.col("Visitors").isNotNull())
    daily = daily.withColumn("__dow", F.dayofweek("Day"))
    med = daily.groupBy("ShopNo", "__dow").agg(F.percentile(F.col("Visitors").cast("double"), 0.5).alias("M"))
    dev = daily.join(med, ["ShopNo", "__dow"]).withColumn("__ad", F.abs(F.col("Visitors") - F.col("M")))
    mad = dev.groupBy("ShopNo", "__dow").agg(F.percentile("__ad", 0.5).alias("MAD"))
    scored = (dev.join(mad, ["ShopNo", "__dow"]).filter(F.col("MAD") > 0)
              .withColumn("Score", (F.col("Visitors") - F.col("M")) / (F.lit(1.4826) * F.col("MAD"))))
    return (scored.filter(F.abs("Score") > threshold)
            .select("ShopNo", "Day", F.col("Visitors").cast("bigint").alias("Visitors"),
                    F.col("M").alias("Expected"), "Score"))


def store_conversion_by_day(footfall: DataFrame, stores: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Invoices per visitor per shop and day; invoices reach shops by code containment."""
    visitors = daily_visitors(footfall, stores).select("ShopNo", "Day", "Visitors")
    inv = (invoices(pos_lines).groupBy(F.col("Warehouse").alias("Code"), pos_date("CreateDate").alias("Day"))
           .agg(F.count(F.lit(1)).alias("Invoices")))
    inv_shops = (inv.join(shop_code_map(stores), "Code")
                 .groupBy("ShopNo", "Day").agg(F.sum("Invoices").alias("Invoices")))
    both = visitors.join(inv_shops, ["ShopNo", "Day"], "full_outer")
    v = F.coalesce("Visitors", F.lit(0)).cast("bigint")
    return both.select("ShopNo", "Day", v.alias("Visitors"),
                       F.coalesce("Invoices", F.lit(0)).cast("bigint").alias("Invoices"),
                       F.when(v > 0, F.coalesce("Invoices", F.lit(0)) / v).cast("double").alias("Conversion"))


def weekly_store_scorecard(footfall: DataFrame, stores: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Weekly visitors, invoices, conversion, net sales and average basket per shop."""
    daily = store_conversion_by_day(footfall, stores, pos_lines)
    weekly = (daily.groupBy("ShopNo", week_start("Day").alias("Week"))
              .agg(F.sum("Visitors").alias("Visitors"), F.sum("Invoices").alias("Invoices")))
    values = (invoices(pos_lines)
              .groupBy(F.col("Warehouse").alias("Code"), week_start(pos_date("CreateDate")).alias("Week"))
              .agg(F.sum("Value").alias("Value")))
    sales = (values.join(shop_code_map(stores), "Code")
             .groupBy("ShopNo", "Week").agg(F.sum("Value").alias("NetSales")))
    out = weekly.join(sales, ["ShopNo", "Week"], "left")
    net = F.coalesce("NetSales", F.lit(0)).cast("decimal(38,2)")
    return out.select("ShopNo", "Week", F.col("Visitors").cast("bigint").alias("Visitors"),
                      F.col("Invoices").cast("bigint").alias("Invoices"), net.alias("NetSales"),
                      F.when(F.col("Visitors") > 0, F.col("Invoices") / F.col("Visitors")).cast("double")
                      .alias("Conversion"),
                      F.when(F.col("Invoices") != 0, net.cast("double") / F.col("Invoices")).cast("double")
                      .alias("AvgBasket"))


# ---- jobs over a folder of tables ---------------------------------------

def run_weekly_footfall_feed(spark: SparkSession, tables: str, as_of="2024-03-13",
                             out: str | None = None) -> DataFrame:
    """Build the feed, export it as tab-separated text with a header, return it.

    The feed is written as a table first, and that table is exported and returned, so
    it is computed once and every run reads the tables as they are then."""
    t = Tables(spark, tables)
    feed = materialize(weekly_footfall_feed(t.footfall, t.stores, as_of), "feed_rows")
    write_delimited(feed, out or scratch_dir(spark, "weekly_footfall_feed"), "\t", True)
    return feed


def run_daily_visitors(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return daily_visitors(t.footfall, t.stores)


def run_footfall_hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return footfall_hourly_profile(t.footfall, t.stores)


def run_footfall_reading_quality(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return footfall_reading_quality(t.footfall, t.stores)


def run_footfall_anomaly_days(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return footfall_anomaly_days(t.footfall, t.stores)


def run_store_conversion_by_day(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return store_conversion_by_day(t.footfall, t.stores, t.pos_lines)


def run_weekly_store_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return weekly_store_scorecard(t.footfall, t.stores, t.pos_lines)
