"""Market-basket analysis: which styles are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.catalogue import latest_product_version
from stockroom.sources.tables import Tables


def styles_bought_together(pos_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of styles that share an invoice, with its lift over chance.

    A style counts once per invoice.  Pairs are formed within an invoice and counted before
    they are shuffled, so a style on every third invoice costs one row per task and
    partner.  Pairs of a long invoice are dealt out one by one and never held together.
    """
    lines = (pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))
             .select("Company", F.trim("Warehouse").alias("Warehouse"), "CreateDate", "InvoiceNumber", "ItemNumber")
             .distinct())
    styles = latest_product_version(products).select("Company", "ItemNumber", F.col("Specification1").alias("Style"))
    baskets = (lines.join(styles.dropna(subset=["Style"]), ["Company", "ItemNumber"])
               .groupBy("Company", "Warehouse", "CreateDate", "InvoiceNumber")
               .agg(F.sort_array(F.collect_set("Style")).alias("Styles")))
    pairs = (baskets.select("Styles", F.posexplode("Styles").alias("at", "StyleA"))
             .select("StyleA", F.explode(F.slice("Styles", F.col("at") + 2, F.size("Styles"))).alias("StyleB"))
             .groupBy("StyleA", "StyleB").agg(F.count(F.lit(1)).alias("Invoices")))
    each = baskets.select(F.explode("Styles").alias("Style")).groupBy("Style").agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(baskets.agg(F.count(F.lit(1)).alias("Total")))  # one row
    lift = F.col("Invoices") * F.col("Total") / (F.col("InvoicesA").cast("double") * F.col("InvoicesB"))
    return (pairs.join(each.toDF("StyleA", "InvoicesA"), "StyleA").join(each.toDF("StyleB", "InvoicesB"), "StyleB")
            .crossJoin(total).select("StyleA", "StyleB", "Invoices", "InvoicesA", "InvoicesB", lift.alias("Lift")))


def run_styles_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return styles_bought_together(t.pos_lines, t.products)
