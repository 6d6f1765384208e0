"""Continuously maintained aggregates over arriving door counts, sales and movements.

No watermark is set: late rows always update their own day or month, never
get dropped, at the cost of keeping one state row per key (shop-day, store-day,
item-store-month) and, for de-duplication, one per line key seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import erp_date, month_first, pos_date
from stockroom.functions.numbers import amount, quantity
from stockroom.operators.movements import DOC, type_movements
from stockroom.operators.stores import shop_code_map

OPENING_HOUR = 8


def daily_visitors_stream(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Visitors and matched readings per (ShopNo, Day), from opening hour on.

    ``readings`` is a stream of footfall rows; ``stores`` is a static table,
    joined as the static side of a stream-static join.
    """
    shops = shop_code_map(stores)
    return (readings.filter(F.hour("TrafficDate") >= OPENING_HOUR)
            .select(F.trim("ShopNo").alias("Code"), "TrafficDate", "InCount")
            .join(shops, "Code")
            .groupBy("ShopNo", F.to_date("TrafficDate").alias("Day"))
            .agg(F.sum("InCount").cast("bigint").alias("Visitors"),
                 F.count(F.lit(1)).cast("bigint").alias("Readings")))


def store_sales_streams(pos_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregates per (Warehouse, Day) that together give daily store sales.

    The first sums amounts, units and goods lines; the second keeps the set of
    invoice keys seen (streaming de-duplication) and counts invoices with a
    goods line.  Join their current results to get the full row.
    """
    lines = (pos_lines.filter(F.col("InvoiceType").isin(31, 35))
             .withColumn("Warehouse", F.trim("Warehouse"))
             .withColumn("Day", pos_date("CreateDate")))
    goods = F.col("InvoiceType") == 31
    sums = (lines.groupBy("Warehouse", "Day")
            .agg(F.sum(F.when(goods, F.col("LocalAmount")).otherwise(F.lit(0))).alias("GoodsAmount"),
                 F.sum(F.when(~goods, F.col("LocalAmount")).otherwise(F.lit(0))).alias("Discount"),
                 F.sum(F.when(goods, F.coalesce("InvoiceQuantity", F.lit(0))).otherwise(F.lit(0))).alias("Units"),
                 F.sum(goods.cast("long")).alias("Lines")))
    invoices = (lines.filter(goods)
                .dropDuplicates(["Company", "Warehouse", "CreateDate", "InvoiceNumber"])
                .groupBy("Warehouse", "Day").agg(F.count(F.lit(1)).alias("Invoices")))
    return sums, invoices


def combine_store_sales(sums: DataFrame, invoices: DataFrame) -> DataFrame:
    """Daily store sales from the two aggregates' current results."""
    out = sums.join(invoices, ["Warehouse", "Day"], "left")
    return out.select(
        "Warehouse", "Day",
        F.col("GoodsAmount").cast("decimal(28,2)").alias("GoodsAmount"),
        F.col("Discount").cast("decimal(28,2)").alias("Discount"),
        (F.col("GoodsAmount") - F.col("Discount")).cast("decimal(29,2)").alias("NetAmount"),
        F.col("Units").cast("decimal(22,2)").alias("Units"),
        F.coalesce("Invoices", F.lit(0)).cast("bigint").alias("Invoices"),
        F.col("Lines").cast("bigint").alias("Lines"))


def movement_positions_stream(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Net quantity and value per (ItemNumber, Warehouse, Month) from a stream of
    document lines; a line (MBLNR, MJAHR, ZEILE) delivered again is ignored.
    ``headers`` is the complete, static header table."""
    unique = lines.dropDuplicates(["MBLNR", "MJAHR", "ZEILE"])
    typed = type_movements(unique, headers).filter(F.col("PostingDate").isNotNull())
    return (typed.groupBy("ItemNumber", "Warehouse", month_first("PostingDate").alias("Month"))
            .agg(F.sum(F.col("Sign") * F.col("Quantity")).cast("decimal(38,0)").alias("Quantity"),
                 F.sum(F.col("Sign") * F.col("Value")).cast("decimal(38,0)").alias("Value"),
                 F.max("PostingDate").alias("LastPosting"),
                 F.count(F.lit(1)).cast("bigint").alias("Lines")))


def movement_documents_stream(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The state of every document (MBLNR, MJAHR) while its lines and headers both stream in.

    The two streams are stacked and gathered per document, so it does not matter which
    comes first or how late.  The state keeps a document's distinct lines and its latest
    header.  State is ``complete``, ``no header`` or ``no lines``.
    """
    sign = F.when(F.col("SHKZG") == "H", -1).otherwise(1)
    events = lines.select(*DOC, F.struct(
        "ZEILE", (sign * quantity("MENGE")).cast("decimal(38,0)").alias("Quantity"),
        (sign * amount("DMBTR")).cast("decimal(38,0)").alias("Value")).alias("Line")).unionByName(
        headers.select(*DOC, F.struct(erp_date("CPUDT").alias("entered"), "CPUTM", "BUDAT").alias("Header")),
        allowMissingColumns=True)
    documents = events.groupBy(*DOC).agg(F.collect_set("Line").alias("Found"), F.max("Header").alias("Header"))

    def total(name: str) -> Column:
        return F.aggregate("Found", F.lit(0).cast("decimal(38,0)"),
                           lambda all, line: (all + line[name]).cast("decimal(38,0)")).alias(name)

    return documents.select(
        *DOC, F.size("Found").cast("long").alias("Lines"), total("Quantity"), total("Value"),
        erp_date("Header.BUDAT").alias("PostingDate"),
        F.when(F.col("Header").isNull(), "no header").when(F.size("Found") == 0, "no lines").otherwise("complete").alias("State"))
