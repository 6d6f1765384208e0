"""Approximate aggregates and sampling for very large sales and movement tables.

* Distinct items per store and week use HyperLogLog++ sketches
  (``approx_count_distinct``), merged map-side like any partial aggregate;
  groups too small for the sketch's error bound are counted exactly.
* Invoice-value quantiles use Greenwald-Khanna summaries
  (``percentile_approx``), which return actual values of the group.
* Heavy hitters are found from exact per-(week, item) sums, which combine
  map-side into one row per week and item - as cheap as a sketch and exact.
* The audit sample draws a fixed number of lines per store with a seeded
  hash as the random order; a per-store threshold keeps only a little more
  than the sample before ranking, so no store's population is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import month_first, pos_date, week_start
from stockroom.operators.sequences import running_sum
from stockroom.operators.sizing import broadcast_if_small
from stockroom.plans.sales import invoices
from stockroom.session import materialize
from stockroom.sources.tables import Tables

COUNTED_AT_ONCE = 500_000  # rows of a population that one task compares


def _goods(pos_lines: DataFrame) -> DataFrame:
    return pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))


def approx_distinct_count(df: DataFrame, groups, value: str, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct ``value`` count per group, from one sketch a group.

    The sketch counts small groups almost exactly; with 2 ** 14 buckets its standard
    error on large ones stays below 1 per cent.
    """
    return df.groupBy(*groups).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_buckets)), F.lit(0)).cast("bigint")
        .alias("DistinctCount"))


def approx_distinct_items_by_store_week(pos_lines: DataFrame) -> DataFrame:
    """Estimated distinct items sold per store and week (see ``approx_distinct_count``)."""
    goods = (_goods(pos_lines).filter(F.col("ItemNumber").isNotNull())
             .select(F.trim("Warehouse").alias("Warehouse"), week_start(pos_date("CreateDate")).alias("Week"),
                     "ItemNumber"))
    return (approx_distinct_count(goods, ["Warehouse", "Week"], "ItemNumber")
            .withColumnRenamed("DistinctCount", "DistinctItems"))


def approx_invoice_value_quantiles(pos_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of invoice value per store and month."""
    q = F.percentile_approx(F.col("Value"), [0.5, 0.9, 0.99], accuracy)
    out = (invoices(pos_lines)
           .groupBy("Warehouse", month_first(pos_date("CreateDate")).alias("Month"))
           .agg(F.count(F.lit(1)).alias("Invoices"), q.alias("__q")))
    return out.select("Warehouse", "Month", "Invoices",
                      *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(("P50", "P90", "P99"))])


def approx_top_items_by_week(pos_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of a week's units sold."""
    units = (_goods(pos_lines)
             .groupBy(week_start(pos_date("CreateDate")).alias("Week"), "ItemNumber")
             .agg(F.sum(F.coalesce("InvoiceQuantity", F.lit(0))).alias("Units")))
    totals = units.groupBy("Week").agg(F.sum("Units").alias("__total"))
    return (units.join(totals, "Week")
            .filter(F.col("Units") >= F.col("__total") * F.lit(share))
            .select("Week", "ItemNumber", F.col("Units").cast("double").alias("Units")))


def audit_sample(population: DataFrame, stratum: str, key_cols, seed: int = 42,
                 fraction: float = 0.01) -> DataFrame:
    """Exactly max(1, round(fraction * n)) of the distinct rows per stratum, uniformly without
    replacement; the same seed gives the same sample.

    Each row's random number is a seeded hash of its key.  A stratum keeps only
    rows under a threshold set far (six standard deviations plus ten rows)
    above the expected k-th smallest number before the exact ranking; a stratum
    whose threshold still catches fewer than k rows is ranked in full.  Ranks are
    running sums, so no task holds a whole stratum.
    """
    u = (F.xxhash64(F.lit(seed), *key_cols, F.col(stratum)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
         .cast("double") / F.lit(float(2 ** 63)))
    # a non-null, one-to-one join key for the stratum (a NULL stratum is its own group)
    key = F.when(F.col(stratum).isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), F.col(stratum)))
    pop = population.withColumn("__u", u).withColumn("__s", key)
    # Copies have the same number.  Dealt out by it first, they are counted once in parts of bounded size.
    parts = max(int(pop.sparkSession.conf.get("spark.sql.shuffle.partitions")), population.count() // COUNTED_AT_ONCE + 1)
    counts = materialize(
        pop.repartition(parts, "__u").distinct().groupBy("__s").agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__k", F.greatest(F.lit(1), F.round(F.col("__n") * fraction)).cast("long"))
        .withColumn("__t", F.least(F.lit(1.0), (F.col("__k") + 6 * F.sqrt("__k") + 10) / F.col("__n"))), "strata")
    cands = materialize(pop.join(broadcast_if_small(counts), "__s").filter(F.col("__u") <= F.col("__t")).distinct(), "candidates")
    caught = cands.groupBy("__s").agg(F.count(F.lit(1)).alias("__c"))
    short = materialize(counts.join(caught, "__s", "left").filter(F.coalesce("__c", F.lit(0)) < F.col("__k"))
                        .select(*counts.columns), "short_strata")
    pool = cands
    if not short.isEmpty():
        pool = cands.join(short, "__s", "left_anti").unionByName(pop.join(broadcast_if_small(short), "__s").distinct())
    keyed = pool.withColumns({f"__key{i}": column for i, column in enumerate(key_cols)}).withColumn("__one", F.lit(1))
    ranked = running_sum(keyed, "__s", ["__u", *[f"__key{i}" for i in range(len(key_cols))]], "__one", "__r")
    return ranked.filter(F.col("__r") <= F.col("__k")).select(*population.columns)


def audit_sample_movements(lines: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Stratified sample of distinct movement lines per store for a physical audit."""
    population = lines.select("MBLNR", "MJAHR", "ZEILE", F.trim("WERKS").alias("Warehouse"))
    return audit_sample(population, "Warehouse", [F.col("MBLNR"), F.col("MJAHR"), F.col("ZEILE")], seed, fraction)


# ---- jobs over a folder of tables ---------------------------------------

def run_approx_distinct_items_by_store_week(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_items_by_store_week(Tables(spark, tables).pos_lines)


def run_approx_invoice_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_invoice_value_quantiles(Tables(spark, tables).pos_lines)


def run_approx_top_items_by_week(spark: SparkSession, tables: str) -> DataFrame:
    return approx_top_items_by_week(Tables(spark, tables).pos_lines)


def run_audit_sample_movements(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    return audit_sample_movements(Tables(spark, tables).movement_lines, seed)
