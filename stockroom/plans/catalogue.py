"""Catalogue, barcode, store and price jobs.

The catalogue entry of an item is its newest product version in business
area 10; its barcode is the most recently created alias number; its store price
as of a date is the winner described in ``stockroom.operators.pricing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.dates import day_number, pos_date
from stockroom.operators.asof import as_of_lookup
from stockroom.operators.pricing import (
    PRICE_KEY, effective_price, price_entries, price_timeline, price_with_fallback,
)
from stockroom.operators.ranking import first_per_key
from stockroom.operators.sizing import broadcast_if_small
from stockroom.operators.stores import shop_code_map
from stockroom.sources.tables import Tables

BUSINESS_AREA = "10"


def latest_product_version(products: DataFrame, business_area: str = BUSINESS_AREA) -> DataFrame:
    """Newest area-10 product version per (Company, ItemNumber): style, colour, size.

    Ties on CreateDate go to the smallest (Specification1, DimensionX,
    DimensionY), NULL first.
    """
    in_area = products.filter(F.trim("BusinessArea") == business_area)
    best = first_per_key(in_area, ["Company", "ItemNumber"],
                         [F.col("CreateDate").desc(), F.col("Specification1").asc_nulls_first(),
                          F.col("DimensionX").asc_nulls_first(), F.col("DimensionY").asc_nulls_first()])
    return best.select("Company", "ItemNumber", "Specification1", "DimensionX", "DimensionY",
                       "CreateDate")


def latest_barcode(barcodes: DataFrame) -> DataFrame:
    """Most recent trimmed alias number per (Company, ItemNumber); ties to the smallest."""
    trimmed = barcodes.select("Company", "ItemNumber", F.trim("AliasNumber").alias("AliasNumber"),
                              "CreateDate")
    return first_per_key(trimmed, ["Company", "ItemNumber"],
                         [F.col("CreateDate").desc(), F.col("AliasNumber").asc()])


def effective_store_price(price_list: DataFrame, cutoff="2024-03-10") -> DataFrame:
    """Winning store price per (Company, ItemNumber, trimmed Entitycode1) at ``cutoff``."""
    return (effective_price(price_list, cutoff)
            .select("Company", "ItemNumber", F.col("Store").alias("Entitycode1"), "SalesCampaign",
                    "ValidFrom", "SalesPrice"))


def price_with_store_fallback(price_list: DataFrame, cutoff="2024-03-13",
                              fallback: str = "best") -> DataFrame:
    """Price for every (Company, ItemNumber) at every store code of the price list,
    falling back to the item's best store price where the store has none.

    The request list is the product of the priced items and the store codes,
    which is the result's size by definition.  The store codes are broadcast
    to the items when a bounded count shows they are few (one row per store).
    """
    entries = price_entries(price_list)
    items = entries.select("Company", "ItemNumber").distinct()
    stores = entries.select("Store").distinct()
    requests = items.crossJoin(broadcast_if_small(stores))
    return (price_with_fallback(requests, price_list, cutoff, fallback)
            .select("Company", "ItemNumber", "Store", "SalesCampaign", "SalesPrice", "FromStore"))


def store_code_matches(stores: DataFrame, pos_lines: DataFrame, return_lines: DataFrame,
                       price_list: DataFrame, footfall: DataFrame) -> DataFrame:
    """Every (Code, ShopNo) where a code used by sales, returns, prices or door
    counters is contained in an active shop's code.  ShopNo is trimmed."""
    codes = (pos_lines.select(F.trim("Warehouse").alias("Code"))
             .unionByName(return_lines.select(F.trim("Warehouse").alias("Code")))
             .unionByName(price_list.select(F.trim("Entitycode1").alias("Code")))
             .unionByName(footfall.select(F.trim("ShopNo").alias("Code")))
             .filter(F.col("Code").isNotNull()).distinct())
    return codes.join(shop_code_map(stores, trim_shop=True), "Code").distinct()


def price_tie_report(price_list: DataFrame, cutoff="2024-03-10") -> DataFrame:
    """Store prices whose winning entries tie on campaign, validity and creation
    stamp but carry different prices, so the choice between them is arbitrary."""
    cands = price_entries(price_list).filter(F.col("ValidFrom") <= day_number(cutoff))
    w = Window.partitionBy(*PRICE_KEY).orderBy(
        F.col("SalesCampaign").asc_nulls_first(), F.col("ValidFrom").desc(),
        F.col("CreateDate").desc(), F.col("CreateTime").desc())
    top = cands.withColumn("__r", F.rank().over(w)).filter(F.col("__r") == 1)
    return (top.groupBy(*PRICE_KEY)
            .agg(F.countDistinct("SalesPrice").alias("Prices"),
                 F.min("SalesPrice").alias("LowPrice"), F.max("SalesPrice").alias("HighPrice"))
            .filter(F.col("Prices") >= 2)
            .select("Company", "ItemNumber", F.col("Store").alias("Entitycode1"), "Prices",
                    "LowPrice", "HighPrice"))


def price_change_events(price_list: DataFrame) -> DataFrame:
    """Each date on which the winning store price or campaign changes, with old and new."""
    tl = price_timeline(price_list)
    w = Window.partitionBy(*PRICE_KEY).orderBy("ValidFrom")
    with_prev = (tl.withColumn("OldPrice", F.lag("SalesPrice").over(w))
                 .withColumn("OldCampaign", F.lag("SalesCampaign").over(w))
                 .withColumn("__first", F.row_number().over(w) == 1))
    changed = with_prev.filter(F.col("__first") | ~F.col("SalesPrice").eqNullSafe(F.col("OldPrice"))
                               | ~F.col("SalesCampaign").eqNullSafe(F.col("OldCampaign")))
    return changed.select("Company", "ItemNumber", F.col("Store").alias("Entitycode1"),
                          pos_date("ValidFrom").alias("Day"), "OldPrice",
                          F.col("SalesPrice").alias("NewPrice"), "OldCampaign",
                          F.col("SalesCampaign").alias("NewCampaign"))


def barcode_conflicts(barcodes: DataFrame) -> DataFrame:
    """Trimmed barcodes held by two or more distinct company items."""
    return (barcodes.groupBy(F.trim("AliasNumber").alias("AliasNumber"))
            .agg(F.countDistinct("Company", "ItemNumber").alias("Items"),
                 F.countDistinct("Company").alias("Companies"),
                 F.max("CreateDate").alias("Latest"))
            .filter(F.col("Items") >= 2))


def unpriced_sales_report(pos_lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Goods lines with no store price valid on their own sale date, per store and day.

    A line is priced when its store has an entry valid from on or before the
    sale date, i.e. when the earliest ValidFrom of (Company, ItemNumber, Store)
    is on or before it - so one aggregate and an equi-join replace a per-line
    range lookup.
    """
    first_valid = (price_entries(price_list).groupBy(*PRICE_KEY)
                   .agg(F.min("ValidFrom").alias("__first")))
    sales = (pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0)
                              & F.col("ItemNumber").isNotNull())
             .select("Company", "ItemNumber", F.trim("Warehouse").alias("Store"), "CreateDate",
                     "LocalAmount"))
    flagged = (sales.join(first_valid, PRICE_KEY, "left")
               .withColumn("__unpriced", ~F.coalesce(F.col("__first") <= F.col("CreateDate"),
                                                     F.lit(False))))
    return (flagged.groupBy(F.col("Store").alias("Warehouse"), pos_date("CreateDate").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Lines"),
                 F.count(F.when(F.col("__unpriced"), 1)).alias("Unpriced"),
                 F.coalesce(F.sum(F.when(F.col("__unpriced"), F.col("LocalAmount"))),
                            F.lit(0)).cast("decimal(28,2)").alias("UnpricedAmount")))


def list_price_on_sale_day(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add ListPrice/ListCampaign: each line's store winner at cutoff = its CreateDate.

    ``lines`` has Company, ItemNumber, Warehouse (trimmed) and CreateDate.  The
    winner only changes on a ValidFrom date, so the price timeline is looked up
    as of each distinct sale day and joined back on (key, day).
    """
    tl = (price_timeline(price_list)
          .select("Company", "ItemNumber", "Store", F.col("ValidFrom").alias("Day"),
                  "SalesPrice", "SalesCampaign"))
    days = lines.select("Company", "ItemNumber", F.col("Warehouse").alias("Store"),
                        F.col("CreateDate").alias("Day")).distinct()
    asof = as_of_lookup(tl, days, PRICE_KEY, "Day", ["SalesPrice", "SalesCampaign"])
    asof = asof.select("Company", "ItemNumber", F.col("Store").alias("Warehouse"),
                       F.col("Day").alias("CreateDate"), F.col("SalesPrice").alias("ListPrice"),
                       F.col("SalesCampaign").alias("ListCampaign"))
    return lines.join(asof, ["Company", "ItemNumber", "Warehouse", "CreateDate"], "left")


# ---- jobs over a folder of tables ---------------------------------------

def run_latest_product_version(spark: SparkSession, tables: str) -> DataFrame:
    return latest_product_version(Tables(spark, tables).products)


def run_latest_barcode(spark: SparkSession, tables: str) -> DataFrame:
    return latest_barcode(Tables(spark, tables).barcodes)


def run_effective_store_price(spark: SparkSession, tables: str, cutoff="2024-03-10") -> DataFrame:
    return effective_store_price(Tables(spark, tables).price_list, cutoff)


def run_price_with_store_fallback(spark: SparkSession, tables: str, cutoff="2024-03-13") -> DataFrame:
    return price_with_store_fallback(Tables(spark, tables).price_list, cutoff)


def run_price_with_store_fallback_all(spark: SparkSession, tables: str, cutoff="2024-03-13") -> DataFrame:
    """Prices with every fallback kept, to reconcile feeds that were produced that way."""
    return price_with_store_fallback(Tables(spark, tables).price_list, cutoff, "all")


def run_store_code_matches(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return store_code_matches(t.stores, t.pos_lines, t.return_lines, t.price_list, t.footfall)


def run_price_tie_report(spark: SparkSession, tables: str, cutoff="2024-03-10") -> DataFrame:
    return price_tie_report(Tables(spark, tables).price_list, cutoff)


def run_price_change_events(spark: SparkSession, tables: str) -> DataFrame:
    return price_change_events(Tables(spark, tables).price_list)


def run_barcode_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return barcode_conflicts(Tables(spark, tables).barcodes)


def run_unpriced_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return unpriced_sales_report(t.pos_lines, t.price_list)
