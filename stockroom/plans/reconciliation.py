"""Comparing the tills, billing and stock: the same sales as three systems recorded them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import erp_date, month_first, pos_date
from stockroom.functions.numbers import item_number, quantity
from stockroom.operators.movements import distinct_lines, type_movements
from stockroom.plans.stock import SALE
from stockroom.sources.tables import Tables

SOURCES = {"Sold": "decimal(38,2)", "Billed": "decimal(38,0)", "Issued": "decimal(38,0)"}


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the distinct rows of ``df``.  Rows are compared by a digest of all their
    values, so that a wide table is not shuffled whole."""
    values = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.select(*columns, F.sha2(values, 256).alias("__row")).distinct().drop("__row")


def sales_billing_stock_reconciliation(pos_lines: DataFrame, billing_items: DataFrame, lines: DataFrame,
                                       headers: DataFrame) -> DataFrame:
    """Units sold at the tills, billed, and issued from stock per item, store and month.

    The three sources are stacked and summed at once, so a month that only one of them
    knows stays in.  Rows without a valid date are left out; returns are not considered.
    """

    def tagged(df: DataFrame, source: str, item: Column, store: Column, date: Column, units: Column) -> DataFrame:
        return df.select(item.alias("ItemNumber"), store.alias("Warehouse"), month_first(date).alias("Month"),
                         *[(units if name == source else F.lit(0)).cast("decimal(38,2)").alias(name) for name in SOURCES])

    issued = type_movements(distinct_lines(lines), headers).filter(F.col("Movement") == SALE)
    billed = distinct_rows(billing_items, ["MATNR", "WERKS", "PRSDT", "FKIMG"])
    sums = (tagged(pos_lines.filter(F.col("InvoiceType") == 31), "Sold", item_number("ItemNumber"), F.trim("Warehouse"),
                   pos_date("CreateDate"), F.coalesce("InvoiceQuantity", F.lit(0)))
            .unionByName(tagged(billed, "Billed", item_number("MATNR"), F.trim("WERKS"), erp_date("PRSDT"), quantity("FKIMG")))
            .unionByName(tagged(issued, "Issued", F.col("ItemNumber"), F.col("Warehouse"), F.col("PostingDate"),
                                F.col("Quantity")))
            .filter(F.col("Month").isNotNull())
            .groupBy("ItemNumber", "Warehouse", "Month")
            .agg(*[F.sum(name).cast(kind).alias(name) for name, kind in SOURCES.items()]))
    return sums.select("*", (F.col("Sold") - F.col("Billed")).cast("decimal(38,2)").alias("Unbilled"),
                       (F.col("Sold") - F.col("Issued")).cast("decimal(38,2)").alias("Unissued"))


def run_sales_billing_stock_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return sales_billing_stock_reconciliation(t.pos_lines, t.billing_items, t.movement_lines, t.movement_headers)
