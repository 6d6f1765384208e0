"""Forecasts, clustering and price elasticity.

Forecasts choose between a handful of simple predictors (recent mean,
recent median, longer mean and median, a recency-weighted mean and a
mean/median blend) by back-testing every predictor on all weeks before the
forecast date; the predictor with the smallest summed absolute error wins for
all series.  Each series' history is an array with one value a week, so the
work is one grouped pass plus array arithmetic, and the choice is a one-row
aggregate broadcast back to the series - no driver loop.

Clustering runs Lloyd iterations on the shops' 24-hour visitor profiles with
the four centres broadcast (at most four rows) and stops at a fixed point,
where every shop is nearest to its own cluster's mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, date_lit, pos_date, week_start
from stockroom.operators.asof import as_of_lookup
from stockroom.operators.pricing import price_timeline
from stockroom.operators.stores import shop_code_map
from stockroom.plans.catalogue import latest_product_version
from stockroom.plans.footfall import daily_visitors
from stockroom.session import materialize
from stockroom.sources.tables import Tables

# ---- predictors over an array of past values, most recent last -----------------


def _mean(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)


def _median(a: Column) -> Column:
    s = F.array_sort(a)
    n = F.size(s)
    lo = F.element_at(s, ((n + 1) / 2).cast("int"))
    hi = F.element_at(s, (n / 2 + 1).cast("int"))
    return F.when(n % 2 == 1, lo).otherwise((lo + hi) / 2.0)


def _weighted(a: Column) -> Column:
    n = F.size(a)
    num = F.aggregate(F.transform(a, lambda x, i: x * (i + 1)), F.lit(0.0), lambda acc, x: acc + x)
    return num / (n * (n + 1) / 2.0)


PREDICTORS = 6


def _predictors(recent: Column, longer: Column) -> list[Column]:
    return [_mean(recent), _median(recent), _mean(longer), _median(longer), _weighted(recent),
            (_mean(recent) + _median(recent)) / 2.0]


def _choose(series: DataFrame) -> DataFrame:
    """Add ``Forecast`` (>= 0), the next value of each series ``__a`` (oldest first, 8 values at least).

    Every value with 8 before it is a back-test; the predictor with the least
    error over all of them serves all series.
    """
    def predicted(past: Column) -> Column:
        return F.array(*_predictors(F.slice("__a", past - 3, 4), F.slice("__a", past - 7, 8)))

    length = F.size("__a")
    tested = F.filter(F.sequence(F.lit(1), length), lambda past: (past >= 8) & (past < length))
    errors = F.aggregate(tested, F.array_repeat(F.lit(0.0), PREDICTORS), lambda total, past: F.zip_with(
        total, predicted(past), lambda so_far, value: so_far + F.abs(value - F.element_at("__a", past + 1))))
    best = (series.select(errors.alias("e")).agg(*[F.sum(F.col("e")[i]).alias(f"e{i}") for i in range(PREDICTORS)])
            .select(F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("e"), F.lit(i).alias("i"))
                                          for i in range(PREDICTORS)]))["i"].alias("__best")))
    return (series.crossJoin(F.broadcast(best))
            .withColumn("Forecast", F.greatest(F.lit(0.0), F.element_at(predicted(length), F.col("__best") + 1)))
            .drop("__best"))


def _history(values: str) -> Column:
    """The map ``values`` (periods back from 1 on, amount) as an array, oldest first; gaps are zero."""
    oldest = F.greatest(F.array_max(F.map_keys(values)), F.lit(8))
    return F.transform(F.sequence(oldest, F.lit(1), F.lit(-1)), lambda k: F.coalesce(F.col(values)[k], F.lit(0.0)))


def weekly_demand_forecast(pos_lines: DataFrame, as_of="2024-03-04", min_weeks: int = 4) -> DataFrame:
    """Next week's unit sales per item and store from its weekly sales history.

    A series is kept when it sold in at least ``min_weeks`` of the 8 weeks
    before ``as_of``.  It starts with its first sale; weeks without sales count
    as zero.  Predictors are back-tested on all weeks before ``as_of``.
    """
    start = week_start(date_lit(as_of))
    units = (pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))
             .withColumn("Week", week_start(pos_date("CreateDate")))
             .filter(F.col("Week") < start)
             .groupBy("ItemNumber", F.trim("Warehouse").alias("Warehouse"), "Week")
             .agg(F.sum(F.coalesce("InvoiceQuantity", F.lit(0))).cast("double").alias("u")))
    back = (F.datediff(start, "Week") / 7).cast("int")
    recent = F.count(F.when((back <= 8) & (F.col("u") > 0), 1))
    series = (units.groupBy("ItemNumber", "Warehouse")
              .agg(F.map_from_entries(F.collect_list(F.struct(back, F.col("u")))).alias("__m"), recent.alias("__recent"))
              .filter(F.col("__recent") >= min_weeks)
              .select("ItemNumber", "Warehouse", _history("__m").alias("__a")))
    return _choose(series).select("ItemNumber", "Warehouse", "Forecast")


def daily_footfall_forecast(footfall: DataFrame, stores: DataFrame, as_of="2024-03-11") -> DataFrame:
    """Each shop's daily visitors for the 7 days from ``as_of``.

    A day's history is the same weekday in all previous weeks from the first
    reading on (missing days count as zero); shops need readings in each of the
    4 weeks before.  Predictors are back-tested on all weeks before ``as_of``.
    """
    d0 = as_date(as_of)
    daily = daily_visitors(footfall, stores).filter(F.col("Day") < date_lit(d0))
    back = F.datediff(date_lit(d0), "Day")  # from 1 on
    covered = (daily.withColumn("__w", ((back - 1) / 7).cast("int"))
               .filter(F.col("__w") < 4).groupBy("ShopNo")
               .agg(F.countDistinct("__w").alias("__weeks")).filter(F.col("__weeks") == 4).select("ShopNo"))
    # value for target offset j (0..6) and k weeks back (from 1 on): day as_of + j - 7k
    keyed = daily.withColumn("__j", (F.lit(7) - back % 7) % 7).withColumn("__k", ((back + F.col("__j")) / 7).cast("int"))
    series = (keyed.join(covered, "ShopNo", "left_semi")
              .groupBy("ShopNo", "__j")
              .agg(F.map_from_entries(F.collect_list(F.struct("__k", F.coalesce("Visitors", F.lit(0)).cast("double"))))
                   .alias("__m"))
              .select("ShopNo", "__j", _history("__m").alias("__a")))
    shops = covered.crossJoin(F.broadcast(covered.sparkSession.range(7).select(F.col("id").cast("int").alias("__j"))))
    grid = (shops.join(series, ["ShopNo", "__j"], "left")
            .withColumn("__a", F.coalesce("__a", F.array_repeat(F.lit(0.0), 8))))
    return _choose(grid).select("ShopNo", F.date_add(date_lit(d0), F.col("__j")).alias("Day"), "Forecast")


def hourly_profiles(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Per shop (as stored) its 24 hourly shares of visitors (array ``p``), total > 0 only."""
    per = (footfall.select(F.trim("ShopNo").alias("Code"), F.hour("TrafficDate").alias("h"), "InCount")
           .filter(F.col("InCount").isNotNull())
           .groupBy("Code", "h").agg(F.sum("InCount").alias("v"))
           .join(shop_code_map(stores), "Code")
           .groupBy("ShopNo", "h").agg(F.sum("v").alias("v")))
    shops = (per.groupBy("ShopNo").agg(F.map_from_entries(F.collect_list(F.struct("h", "v"))).alias("__m"),
                                       F.sum("v").alias("__t"))
             .filter(F.col("__t") > 0))
    return shops.select("ShopNo", F.transform(F.sequence(F.lit(0), F.lit(23)),
                                              lambda h: F.coalesce(F.col("__m")[h], F.lit(0)).cast("double")
                                              / F.col("__t")).alias("p"))


def _assign(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    dist = F.aggregate(F.zip_with("p", "c", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    scored = profiles.crossJoin(F.broadcast(centres)).withColumn("__d", dist)
    best = scored.groupBy("ShopNo").agg(F.min(F.struct("__d", "Cluster")).alias("__b"))
    return best.select("ShopNo", F.col("__b.Cluster").alias("Cluster")).join(profiles, "ShopNo")


def _centres(assigned: DataFrame) -> DataFrame:
    return (assigned.groupBy("Cluster")
            .agg(*[F.avg(F.col("p")[h]).alias(f"h{h}") for h in range(24)], F.count(F.lit(1)).alias("n"))
            .select("Cluster", F.array(*[F.col(f"h{h}") for h in range(24)]).alias("c")))


def store_clusters_by_footfall_profile(footfall: DataFrame, stores: DataFrame, k: int = 4) -> DataFrame:
    """Cluster shops by the shape of their hourly visitor profile (k-means to a fixed point).

    Seeds are the shops at evenly spaced quantiles of the evening share.  Each
    iteration is written to the shared checkpoint folder to cut the lineage; it
    stops when no shop changes cluster.  A cluster left empty restarts at the shop farthest from its centre.
    """
    profiles = materialize(hourly_profiles(footfall, stores), "shop_profiles")
    spark = profiles.sparkSession
    evening = F.aggregate(F.slice("p", 19, 6), F.lit(0.0), lambda acc, x: acc + x)
    probs = [i / k for i in range(1, k)]
    bounds = profiles.agg(F.percentile_approx(evening, probs, 10000).alias("__b"))
    bucketed = (profiles.withColumn("__e", evening).crossJoin(F.broadcast(bounds))
                .withColumn("Cluster", F.size(F.filter("__b", lambda b: b < F.col("__e")))))
    centres = (bucketed.groupBy("Cluster").agg(F.min(F.struct("__e", "ShopNo", "p")).alias("s"))
               .select("Cluster", F.col("s.p").alias("c")))
    previous = None
    while True:
        centres = materialize(_refill(profiles, centres, k, spark), "cluster_centres")
        assigned = materialize(_assign(profiles, centres), "cluster_assignment")
        if previous is not None:
            moved = (assigned.alias("a").join(previous.alias("b"), "ShopNo")
                     .filter(F.col("a.Cluster") != F.col("b.Cluster")).count())
            if moved == 0:
                return assigned.select("ShopNo", F.col("Cluster").cast("int").alias("Cluster"))
        previous = assigned
        centres = _centres(assigned)


def _refill(profiles: DataFrame, centres: DataFrame, k: int, spark: SparkSession) -> DataFrame:
    """Give every cluster number 0..k-1 a centre, re-seeding missing ones at the
    shops farthest from their nearest centre."""
    have = centres.count()
    if have >= k:
        return centres
    dist = F.aggregate(F.zip_with("p", "c", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    nearest = (profiles.crossJoin(F.broadcast(centres)).withColumn("__d", dist)
               .groupBy("ShopNo").agg(F.min("__d").alias("__d"), F.first("p").alias("p")))
    far = nearest.orderBy(F.col("__d").desc(), "ShopNo").limit(k - have)
    used = centres.select("Cluster")
    free = (spark.range(k).select(F.col("id").cast("int").alias("Cluster"))
            .join(used, "Cluster", "left_anti")
            .withColumn("__i", F.row_number().over(Window.orderBy("Cluster"))))
    extra = (far.withColumn("__i", F.row_number().over(Window.orderBy(F.col("__d").desc(), "ShopNo")))
             .join(free, "__i").select("Cluster", F.col("p").alias("c")))
    return centres.select("Cluster", "c").unionByName(extra)


def price_elasticity_by_style(pos_lines: DataFrame, price_list: DataFrame, products: DataFrame) -> DataFrame:
    """Price elasticity of demand per style from weekly units and the store price in force.

    For every (company, item, store) and week with sales, the store's winning
    price at the week's Monday is looked up as of that day.  Log units are
    regressed on log price within each item-store series (both demeaned per
    series, so only price changes inside a series identify the slope) and the
    slopes are pooled per style: Elasticity = sum(x*y) / sum(x*x).
    """
    weekly = (pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))
              .withColumn("Week", week_start(pos_date("CreateDate")))
              .groupBy("Company", "ItemNumber", F.trim("Warehouse").alias("Store"), "Week")
              .agg(F.sum("InvoiceQuantity").alias("Units"))
              .filter(F.col("Units") > 0)
              .withColumn("Day", (F.year("Week") * 10000 + F.month("Week") * 100 + F.dayofmonth("Week"))))
    tl = price_timeline(price_list).select("Company", "ItemNumber", "Store", F.col("ValidFrom").alias("Day"),
                                           "SalesPrice")
    priced = (as_of_lookup(tl, weekly, ["Company", "ItemNumber", "Store"], "Day", ["SalesPrice"])
              .join(weekly, ["Company", "ItemNumber", "Store", "Day"])
              .filter(F.col("SalesPrice") > 0))
    logs = priced.select("Company", "ItemNumber", "Store", F.log(F.col("SalesPrice").cast("double")).alias("x"),
                         F.log(F.col("Units").cast("double")).alias("y"))
    means = logs.groupBy("Company", "ItemNumber", "Store").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                                               F.countDistinct("x").alias("prices"))
    centred = logs.join(means, ["Company", "ItemNumber", "Store"]).select(
        "Company", "ItemNumber", (F.col("x") - F.col("mx")).alias("x"), (F.col("y") - F.col("my")).alias("y"),
        (F.col("prices") > 1).alias("varies"))
    styles = latest_product_version(products).select("Company", "ItemNumber", F.col("Specification1").alias("Style"))
    return (centred.join(styles, ["Company", "ItemNumber"])
            .groupBy("Style")
            .agg(F.count(F.lit(1)).alias("Observations"),
                 F.count(F.when(F.col("varies"), 1)).alias("WithPriceChange"),
                 F.sum(F.col("x") * F.col("y")).alias("__sxy"), F.sum(F.col("x") * F.col("x")).alias("__sxx"))
            .withColumn("Elasticity", F.when(F.col("__sxx") > 1e-12, F.col("__sxy") / F.col("__sxx")))
            .drop("__sxy", "__sxx"))


# ---- jobs over a folder of tables ---------------------------------------

def run_weekly_demand_forecast(spark: SparkSession, tables: str, as_of="2024-03-04") -> DataFrame:
    return weekly_demand_forecast(Tables(spark, tables).pos_lines, as_of)


def run_daily_footfall_forecast(spark: SparkSession, tables: str, as_of="2024-03-11") -> DataFrame:
    t = Tables(spark, tables)
    return daily_footfall_forecast(t.footfall, t.stores, as_of)


def run_store_clusters_by_footfall_profile(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return store_clusters_by_footfall_profile(t.footfall, t.stores)


def run_price_elasticity_by_style(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return price_elasticity_by_style(t.pos_lines, t.price_list, t.products)
