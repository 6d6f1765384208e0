"""Stock-movement jobs: typing, netting, the stock-on-hand feed and stock reports.

Typed lines come from ``stockroom.operators.movements.type_movements``.  Reports
that read "distinct" lines count an exact repeated delivery once (whole-row
distinct on the raw line); per-day and per-month sums are taken before any
window or join, so a window partition holds one row per calendar day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import (
    as_date, date_lit, day_number, last_week, last_weeks, month_first, month_start,
)
from stockroom.functions.prices import net_price, unit_cost
from stockroom.operators.movements import distinct_typed, monthly_net, type_movements
from stockroom.operators.pricing import winner_tables
from stockroom.operators.stores import shop_by_equal_code
from stockroom.plans.balances import KEY, _period_start, opening_levels, parse_balances, roll_forward_balances
from stockroom.plans.catalogue import latest_barcode, latest_product_version
from stockroom.session import materialize, scratch_dir
from stockroom.sources.delimited import write_delimited
from stockroom.sources.tables import Tables

FEED_COUNTRY = "Vietnam"
RECEIPT = "101"
SALE = "251"
SALE_RETURN = "252"
TRANSFER = "311"
COUNT_DIFFERENCES = ("701", "702")


def type_movement_extract(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every raw line typed once (repeats kept)."""
    return type_movements(lines, headers)


def net_stock_movements(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Signed net quantity and value per item, store and posting month (every row counted)."""
    typed = type_movements(lines, headers).filter(F.col("PostingDate").isNotNull())
    return monthly_net(typed).select("ItemNumber", "Warehouse", "Month", "Quantity", "Value",
                                     "LastPosting", "Lines")


def _stock_priced(t: Tables, as_of) -> DataFrame:
    """Stock on hand per item, company and active store with its price lookups.

    Movement value ignores minus signs and quantity is negative only for a
    leading minus (the feed's reading of the extract); stores match by equal
    trimmed code.  Price: the store's winner at ``as_of``, else the item's best
    store winner - offered only for store codes of the price list.  Columns
    include ItemNumber, Warehouse, Company, ShopNo, Specification1, q, v,
    SalesCampaign, SalesPrice, AliasNumber and PriceSource.
    """
    sunday = last_week(as_of)[1]
    start = month_start(as_of)
    shops = shop_by_equal_code(t.stores)
    codes = shops.select(F.col("Code").alias("Warehouse"))
    typed = (type_movements(t.movement_lines, t.movement_headers, quantity_sign="leading",
                            value_sign="ignore")
             .filter(F.col("Movement").isNotNull() & (F.col("Movement") != RECEIPT)
                     & F.col("MBLNR").isNotNull()
                     & F.col("PostingDate").between(date_lit(start), date_lit(sunday))))
    moves = (typed.join(codes, "Warehouse", "left_semi")
             .select(*KEY, (F.col("Sign") * F.col("Quantity")).alias("q"),
                     (F.col("Sign") * F.col("Value")).alias("v")))
    opening = (parse_balances(t.balances).join(codes, "Warehouse", "left_semi")
               .select(*KEY, F.col("LBKUM").alias("q"), F.col("SALK3").alias("v")))
    on_hand = (moves.unionByName(opening).groupBy(*KEY)
               .agg(F.sum("q").alias("q"), F.sum("v").alias("v"))
               .filter(F.col("q") > 0))
    products = latest_product_version(t.products).select("Company", "ItemNumber", "Specification1")
    stocked = (on_hand.join(shops, F.col("Warehouse") == F.col("Code")).drop("Code")
               .join(products, "ItemNumber"))
    # each lookup is one row per key, joined straight onto the stock rows
    own, fb = winner_tables(t.price_list, as_of)
    price_stores = (t.price_list.select(F.trim("Entitycode1").alias("Warehouse")).distinct()
                    .withColumn("__listed", F.lit(True)))
    barcodes = latest_barcode(t.barcodes).select("Company", "ItemNumber", "AliasNumber")
    full = (stocked.join(own.withColumnRenamed("Store", "Warehouse"), ["Company", "ItemNumber", "Warehouse"], "left")
            .join(fb, ["Company", "ItemNumber"], "left")
            .join(price_stores, "Warehouse", "left")
            .join(barcodes, ["Company", "ItemNumber"], "left"))
    listed = F.coalesce(F.col("__listed"), F.lit(False))
    source = (F.when(listed & F.col("__sp").isNotNull(), "store")
              .when(listed & F.col("__fp").isNotNull(), "fallback").otherwise("none"))
    return (full.withColumn("SalesCampaign", F.when(listed, F.coalesce("__sc", "__fc")))
            .withColumn("SalesPrice", F.when(listed, F.coalesce("__sp", "__fp")))
            .withColumn("PriceSource", source))


def stock_on_hand_feed(t: Tables, as_of="2024-03-13", country: str = FEED_COUNTRY) -> DataFrame:
    """Opening balances plus this month's net movements per item and active store,
    with landed cost, price with store fallback as of ``as_of`` and barcode.
    Unpriced items stay, with NULL prices; identical rows once."""
    full = _stock_priced(t, as_of)
    net = net_price("SalesPrice", 2)
    return full.select(
        F.lit(country).alias("Country"),
        F.lit(as_date(as_of).strftime("%Y/%m/%d")).alias("Date"),
        F.col("ShopNo").alias("StoreName"),
        F.col("Specification1").alias("ArticleNo"),
        F.col("AliasNumber").alias("Barcode"),
        F.lit("").alias("Batch"),
        F.col("q").cast("decimal(36,2)").alias("OnHandQty"),
        unit_cost("v", "q").alias("UnitLandedCost"),
        F.when(F.col("SalesCampaign") == "N", net)
        .otherwise(F.col("SalesPrice").cast("decimal(36,2)")).cast("decimal(36,2)").alias("UnitGrossPrice"),
        net.alias("UnitNetPrice"),
    ).distinct()


def stock_feed_price_check(t: Tables, as_of="2024-03-13") -> DataFrame:
    """Stock-feed lines priced from the item's fallback rather than the store's own
    price, or not priced at all, with the price used."""
    return (_stock_priced(t, as_of).filter(F.col("PriceSource") != "store")
            .select("Company", "ItemNumber", "Warehouse", F.col("ShopNo").alias("StoreName"),
                    F.col("q").cast("decimal(36,2)").alias("OnHandQty"), "PriceSource", "SalesCampaign",
                    "SalesPrice"))


def daily_stock_position(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Running stock position per item and store on each day with movements."""
    typed = distinct_typed(lines, headers)
    days = (typed.groupBy(*KEY, F.col("PostingDate").alias("Day"))
            .agg(F.sum(F.col("Sign") * F.col("Quantity")).cast("decimal(38,0)").alias("DayQty"),
                 F.sum(F.col("Sign") * F.col("Value")).cast("decimal(38,0)").alias("DayValue")))
    w = Window.partitionBy(*KEY).orderBy("Day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(*KEY, "Day", "DayQty", "DayValue",
                       F.sum("DayQty").over(w).cast("decimal(38,0)").alias("Position"),
                       F.sum("DayValue").over(w).cast("decimal(38,0)").alias("PositionValue"))


def negative_stock_report(balances: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Item-stores whose level (opening plus later movements) goes below zero."""
    opening = opening_levels(balances)
    days = (distinct_typed(lines, headers).groupBy(*KEY, F.col("PostingDate").alias("Day"))
            .agg(F.sum(F.col("Sign") * F.col("Quantity")).alias("dq")))
    j = days.join(opening, KEY).filter(F.col("Day") >= F.col("Start"))
    w = Window.partitionBy(*KEY).orderBy("Day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = j.withColumn("Level", F.col("Opening") + F.sum("dq").over(w))
    return (levels.groupBy(*KEY)
            .agg(F.first("Opening").cast("decimal(38,0)").alias("Opening"),
                 F.min(F.when(F.col("Level") < 0, F.col("Day"))).alias("FirstNegative"),
                 F.min("Level").cast("decimal(38,0)").alias("Lowest"))
            .filter(F.col("FirstNegative").isNotNull()))


def slow_moving_stock(balances: DataFrame, lines: DataFrame, headers: DataFrame,
                      as_of="2024-03-13", weeks: int = 8) -> DataFrame:
    """Held item-stores with no sale movement in the ``weeks`` weeks before ``as_of``."""
    d = as_date(as_of)
    lo, hi = d - dt.timedelta(days=7 * weeks), d - dt.timedelta(days=1)
    held = (roll_forward_balances(balances, lines, headers, as_of).groupBy(*KEY)
            .agg(F.sum("LBKUM").cast("decimal(38,0)").alias("Quantity"),
                 F.sum("SALK3").cast("decimal(38,0)").alias("Value"))
            .filter(F.col("Quantity") > 0))
    sales = (distinct_typed(lines, headers).filter(F.col("Movement") == SALE).groupBy(*KEY)
             .agg(F.count(F.when(F.col("PostingDate").between(date_lit(lo), date_lit(hi)), 1)).alias("__recent"),
                  F.max("PostingDate").alias("LastSale")))
    return (held.join(sales, KEY, "left")
            .filter(F.coalesce("__recent", F.lit(0)) == 0)
            .select(*KEY, "Quantity", "Value", "LastSale"))


def stock_cover_weeks(balances: DataFrame, lines: DataFrame, headers: DataFrame,
                      pos_lines: DataFrame, as_of="2024-03-13", weeks: int = 4) -> DataFrame:
    """Current stock on hand over average weekly unit sales of the last ``weeks`` weeks."""
    lo, hi = last_weeks(as_of, weeks)
    on_hand = (roll_forward_balances(balances, lines, headers, as_of).groupBy(*KEY)
               .agg(F.sum("LBKUM").cast("decimal(38,0)").alias("OnHand"))
               .filter(F.col("OnHand") > 0))
    units = (pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0)
                              & F.col("CreateDate").between(day_number(lo), day_number(hi)))
             .groupBy("ItemNumber", F.trim("Warehouse").alias("Warehouse"))
             .agg(F.sum("InvoiceQuantity").alias("Units4w")))
    u = F.coalesce("Units4w", F.lit(0)).cast("decimal(28,2)")
    return (on_hand.join(units, KEY, "left")
            .select(*KEY, "OnHand", u.alias("Units4w"),
                    F.when(u > 0, F.col("OnHand").cast("double") / (u.cast("double") / weeks))
                    .alias("CoverWeeks")))


def transfer_flows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Quantity and value transferred from each issuing to each receiving store per month.

    An issuing line (type 311, not automatic) pairs with the automatic counter
    line of its document whose URZEI names the issuing line's ZEILE.
    """
    typed = distinct_typed(lines, headers, keep=["URZEI"])
    issue = (typed.filter((F.col("Movement") == TRANSFER) & ~F.col("Auto"))
             .select("MBLNR", "MJAHR", "ZEILE", F.col("Warehouse").alias("FromWarehouse"),
                     month_first("PostingDate").alias("Month"), "Quantity", "Value"))
    counter = (typed.filter(F.col("Auto"))
               .select("MBLNR", "MJAHR", F.col("URZEI").alias("ZEILE"),
                       F.col("Warehouse").alias("ToWarehouse")))
    return (issue.join(counter, ["MBLNR", "MJAHR", "ZEILE"])
            .groupBy("FromWarehouse", "ToWarehouse", "Month")
            .agg(F.sum("Quantity").cast("decimal(38,0)").alias("Quantity"),
                 F.sum("Value").cast("decimal(38,0)").alias("Value"),
                 F.count(F.lit(1)).alias("Transfers")))


def stock_count_differences(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inventory count gains and losses per store and month (types 701/702)."""
    typed = distinct_typed(lines, headers).filter(F.col("Movement").isin(*COUNT_DIFFERENCES))
    gain, loss = F.col("Sign") == 1, F.col("Sign") == -1

    def total(cond, c):
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("decimal(38,0)")
    out = (typed.groupBy("Warehouse", month_first("PostingDate").alias("Month"))
           .agg(total(gain, "Quantity").alias("GainQty"), total(gain, "Value").alias("GainValue"),
                total(loss, "Quantity").alias("LossQty"), total(loss, "Value").alias("LossValue")))
    return out.withColumn("NetValue", (F.col("GainValue") - F.col("LossValue")).cast("decimal(38,0)"))


def stock_value_by_store_period(balances: DataFrame) -> DataFrame:
    """Balance rows, quantity, value and negative rows per store and balance period."""
    return (parse_balances(balances).groupBy("Warehouse", "LFGJA", "LFMON")
            .agg(F.count(F.lit(1)).alias("Items"),
                 F.sum("LBKUM").cast("decimal(38,0)").alias("Quantity"),
                 F.sum("SALK3").cast("decimal(38,0)").alias("Value"),
                 F.count(F.when(F.col("LBKUM") < 0, 1)).alias("NegativeRows")))


def balance_movement_reconciliation(balances: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each item-store balance (latest period) against the net of all movements
    posted up to that period's end."""
    parsed = parse_balances(balances)
    latest = (parsed.groupBy(*KEY).agg(F.max(F.struct("LFGJA", "LFMON")).alias("__p"))
              .select(*KEY, F.col("__p.LFGJA").alias("LFGJA"), F.col("__p.LFMON").alias("LFMON")))
    bal = (parsed.join(latest, [*KEY, "LFGJA", "LFMON"])
           .groupBy(*KEY, "LFGJA", "LFMON")
           .agg(F.sum("LBKUM").alias("Balance"), F.sum("SALK3").alias("BalanceValue"))
           .withColumn("PeriodEnd", F.date_sub(_period_start(), 1)))
    monthly = (distinct_typed(lines, headers)
               .groupBy(*KEY, month_first("PostingDate").alias("Month"))
               .agg(F.sum(F.col("Sign") * F.col("Quantity")).alias("dq"),
                    F.sum(F.col("Sign") * F.col("Value")).alias("dv")))
    moved = (bal.select(*KEY, "PeriodEnd").join(monthly, KEY)
             .filter(F.col("Month") <= F.col("PeriodEnd"))
             .groupBy(*KEY).agg(F.sum("dq").alias("Moved"), F.sum("dv").alias("MovedValue")))
    out = bal.join(moved, KEY, "left")
    m = F.coalesce("Moved", F.lit(0))
    return out.select(*KEY, "PeriodEnd", F.col("Balance").cast("decimal(38,0)").alias("Balance"),
                      F.col("BalanceValue").cast("decimal(38,0)").alias("BalanceValue"),
                      m.cast("decimal(38,0)").alias("Moved"),
                      F.coalesce("MovedValue", F.lit(0)).cast("decimal(38,0)").alias("MovedValue"),
                      (F.col("Balance") - m).cast("decimal(38,0)").alias("Difference"))


def sell_through_by_style_month(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold through the tills against units received, per style and month.

    Movements are summed per item and month before the styles are joined.
    """
    styles = (latest_product_version(products).groupBy("ItemNumber")
              .agg(F.min("Specification1").alias("Style")).filter(F.col("Style").isNotNull()))
    q, mv = F.col("Quantity"), F.col("Movement")
    per_item = (distinct_typed(lines, headers).filter(mv.isin(RECEIPT, SALE, SALE_RETURN))
                .groupBy("ItemNumber", month_first("PostingDate").alias("Month"))
                .agg(F.sum(F.when(mv == RECEIPT, q)).alias("Received"),
                     F.sum(F.when(mv == SALE, q).when(mv == SALE_RETURN, -q)).alias("Sold")))
    out = (per_item.join(styles, "ItemNumber").groupBy("Style", "Month")
           .agg(F.coalesce(F.sum("Received"), F.lit(0)).cast("decimal(38,0)").alias("Received"),
                F.coalesce(F.sum("Sold"), F.lit(0)).cast("decimal(38,0)").alias("Sold")))
    return out.withColumn("SellThrough", F.when(F.col("Received") != 0,
                                                F.col("Sold").cast("double") / F.col("Received").cast("double")))


# ---- jobs over a folder of tables ---------------------------------------

def run_type_movement_extract(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return type_movement_extract(t.movement_lines, t.movement_headers)


def run_net_stock_movements(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return net_stock_movements(t.movement_lines, t.movement_headers)


def run_stock_on_hand_feed(spark: SparkSession, tables: str, as_of="2024-03-13",
                           out: str | None = None) -> DataFrame:
    """Build the feed, export it as tab-separated text with a header, return it.

    The feed is written as a table first, and that table is exported and returned, so
    it is computed once and every run reads the tables as they are then."""
    feed = materialize(stock_on_hand_feed(Tables(spark, tables), as_of), "feed_rows")
    write_delimited(feed, out or scratch_dir(spark, "stock_on_hand_feed"), "\t", True)
    return feed


def run_stock_feed_price_check(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    return stock_feed_price_check(Tables(spark, tables), as_of)


def run_daily_stock_position(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return daily_stock_position(t.movement_lines, t.movement_headers)


def run_negative_stock_report(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return negative_stock_report(t.balances, t.movement_lines, t.movement_headers)


def run_slow_moving_stock(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    t = Tables(spark, tables)
    return slow_moving_stock(t.balances, t.movement_lines, t.movement_headers, as_of)


def run_stock_cover_weeks(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    t = Tables(spark, tables)
    return stock_cover_weeks(t.balances, t.movement_lines, t.movement_headers, t.pos_lines, as_of)


def run_transfer_flows(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return transfer_flows(t.movement_lines, t.movement_headers)


def run_stock_count_differences(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return stock_count_differences(t.movement_lines, t.movement_headers)


def run_stock_value_by_store_period(spark: SparkSession, tables: str) -> DataFrame:
    return stock_value_by_store_period(Tables(spark, tables).balances)


def run_balance_movement_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return balance_movement_reconciliation(t.balances, t.movement_lines, t.movement_headers)


def run_sell_through_by_style_month(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return sell_through_by_style_month(t.movement_lines, t.movement_headers, t.products)
