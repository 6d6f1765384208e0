"""Sales jobs: net unit prices, billing cost, the weekly sales feed and sales reports.

Point-of-sale invoices are keyed by (Company, trimmed Warehouse, CreateDate,
InvoiceNumber).  Goods lines are type 31 and invoice-discount lines type 35;
other types (vouchers, services) are ignored.  Dates in these tables are
integers ``yyyyMMdd``, so date windows are integer ranges that Parquet
pushes down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import day_number, erp_date, feed_date, last_week, pos_date, week_start
from stockroom.functions.numbers import amount, item_number
from stockroom.functions.prices import gross_price
from stockroom.operators.discounts import allocate_discount, return_lines_eligible, sale_lines
from stockroom.operators.pricing import effective_price
from stockroom.operators.ranking import first_per_key, top_n_per_key
from stockroom.operators.sequences import running_share
from stockroom.operators.stores import shop_code_map
from stockroom.plans.catalogue import latest_barcode, latest_product_version, list_price_on_sale_day
from stockroom.session import materialize, scratch_dir
from stockroom.sources.delimited import write_delimited
from stockroom.sources.tables import Tables

INVOICE = ["Company", "Warehouse", "CreateDate", "InvoiceNumber"]
FEED_COUNTRY = "Vietnam"


def _in_days(col: str, lo, hi):
    return F.col(col).between(day_number(lo), day_number(hi))


def net_unit_prices(pos_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Net quantity and unit price per document and item, for sales and returns.

    Columns: Kind ('sale'/'return'), Company, Warehouse, CreateDate, DocNumber,
    ItemNumber, Qty, UnitNetPrice (and NetAmount, unrounded, for reports).
    """
    sales = allocate_discount(sale_lines(pos_lines)).withColumn("Kind", F.lit("sale"))
    rets = allocate_discount(return_lines_eligible(return_lines)).withColumn("Kind", F.lit("return"))
    cols = ["Kind", "Company", "Warehouse", "CreateDate", "DocNumber", "ItemNumber", "Qty",
            "UnitNetPrice", "NetAmount"]
    return sales.select(*cols).unionByName(rets.select(*cols))


def billing_costs(billing_headers: DataFrame, billing_items: DataFrame,
                  week: tuple | None = None) -> DataFrame:
    """Cost per (InvoiceNumber, ItemNumber, Warehouse) from billing documents.

    Headers and items are joined on VBELN, both dated in ``week`` (or, without
    a week, both with a valid date).  The latest pricing date wins, ties to the
    largest cost.  UnitCost is the line's total cost (WAVWR), not per unit.
    Header copies are collapsed before the join so they cannot fan it out.
    """
    fk = erp_date("FKDAT")
    pr = erp_date("PRSDT")
    if week is None:
        h_ok, i_ok = fk.isNotNull(), pr.isNotNull()
    else:
        h_ok, i_ok = fk.between(week[0], week[1]), pr.between(week[0], week[1])
    heads = (billing_headers.filter(h_ok)
             .select("VBELN", F.trim("XBLNR").alias("InvoiceNumber")).distinct())
    items = (billing_items.filter(i_ok)
             .select("VBELN", item_number("MATNR").alias("ItemNumber"),
                     F.trim("WERKS").alias("Warehouse"), pr.alias("PRSDT"),
                     amount("WAVWR", "leading").alias("UnitCost")))
    joined = items.join(heads, "VBELN")
    best = first_per_key(joined, ["InvoiceNumber", "ItemNumber", "Warehouse"],
                         [F.col("PRSDT").desc(), F.col("UnitCost").desc()])
    return best.select("InvoiceNumber", "ItemNumber", "Warehouse", "PRSDT", "UnitCost")


def billing_cost_lookup(billing_headers: DataFrame, billing_items: DataFrame,
                        as_of="2024-03-13") -> DataFrame:
    """Cost per POS invoice, item and store from last week's billing documents."""
    return billing_costs(billing_headers, billing_items, last_week(as_of))


def weekly_sales_feed(t: Tables, as_of="2024-03-13", country: str = FEED_COUNTRY) -> DataFrame:
    """Last week's sales and returns at net prices with catalogue, store price as of
    the week's Sunday, shop, barcode and billing cost; identical rows once.

    Lines are joined to the many-to-one lookups on their keys (price, product,
    barcode, cost), then to the shops their store code reaches.  A line without
    product, price or shop drops; barcode and cost stay NULL when absent.
    """
    monday, sunday = last_week(as_of)
    pos = t.pos_lines.filter(_in_days("CreateDate", monday, sunday))
    rets = t.return_lines.filter(_in_days("CreateDate", monday, sunday))
    lines = net_unit_prices(pos, rets)
    prices = (effective_price(t.price_list, sunday)
              .select("Company", "ItemNumber", F.col("Store").alias("Warehouse"),
                      "SalesCampaign", "SalesPrice"))
    products = latest_product_version(t.products).drop("CreateDate")
    barcodes = latest_barcode(t.barcodes).select("Company", "ItemNumber", "AliasNumber")
    costs = (billing_cost_lookup(t.billing_headers, t.billing_items, as_of)
             .select(F.col("InvoiceNumber").alias("__doc"), "ItemNumber", "Warehouse", "UnitCost"))
    shops = shop_code_map(t.stores, trim_shop=True).withColumnRenamed("ShopNo", "Location")
    joined = (lines.join(prices, ["Company", "ItemNumber", "Warehouse"])
              .join(products, ["Company", "ItemNumber"])
              .join(barcodes, ["Company", "ItemNumber"], "left")
              .withColumn("__doc", F.col("DocNumber").cast("string"))
              .join(costs, ["__doc", "ItemNumber", "Warehouse"], "left")
              .join(shops, F.col("Warehouse") == F.col("Code")))
    qty = F.round("Qty", 0).cast("decimal(36,0)")
    return joined.select(
        F.lit(country).alias("Country"),
        feed_date(pos_date("CreateDate"), "yyyy/MM/dd").alias("Date"),
        "Location",
        F.col("Specification1").alias("Stylecode"),
        F.col("DimensionX").alias("Color"),
        F.col("DimensionY").alias("Size"),
        F.col("AliasNumber").alias("Barcode"),
        F.when(F.col("Kind") == "return", -qty).otherwise(qty).cast("decimal(36,0)").alias("InvoiceQuantity"),
        F.col("UnitCost").cast("decimal(38,0)").alias("UnitCost"),
        gross_price("SalesPrice", "SalesCampaign", 0).alias("Grossprice"),
        F.col("UnitNetPrice").alias("NetPrice"),
        F.lit("").alias("NetSGD"),
        F.col("DocNumber").alias("TranNo"),
        F.lit("").alias("staffcode"),
    ).distinct()


def weekly_sales_feed_unmatched(t: Tables, as_of="2024-03-13") -> DataFrame:
    """Last week's lines that the sales feed drops, with the first lookup that lacks them.

    ``Reason`` is 'product' (no catalogue entry), 'price' (no store price as of the
    week's Sunday) or 'shop' (no shop for the store code).
    """
    monday, sunday = last_week(as_of)
    lines = net_unit_prices(t.pos_lines.filter(_in_days("CreateDate", monday, sunday)),
                            t.return_lines.filter(_in_days("CreateDate", monday, sunday)))
    item, store = ["Company", "ItemNumber"], F.col("Store").alias("Warehouse")
    products = latest_product_version(t.products).select(*item, F.lit(True).alias("__product"))
    prices = effective_price(t.price_list, sunday).select(*item, store, F.lit(True).alias("__price"))
    shops = shop_code_map(t.stores).select(F.col("Code").alias("Warehouse"), F.lit(True).alias("__shop")).distinct()
    reason = (F.when(F.col("__product").isNull(), "product").when(F.col("__price").isNull(), "price")
              .when(F.col("__shop").isNull(), "shop"))
    return (lines.join(products, item, "left").join(prices, [*item, "Warehouse"], "left")
            .join(shops, "Warehouse", "left").withColumn("Reason", reason).filter(F.col("Reason").isNotNull())
            .select("Kind", "Company", "Warehouse", "CreateDate", "DocNumber", "ItemNumber",
                    F.col("Qty").cast("decimal(22,2)").alias("Qty"), "UnitNetPrice", "Reason"))


# ---- point-of-sale reports ----------------------------------------------

def _invoice_lines(pos_lines: DataFrame) -> DataFrame:
    return (pos_lines.filter(F.col("InvoiceType").isin(31, 35))
            .withColumn("Warehouse", F.trim("Warehouse"))
            .withColumn("__goods", F.col("InvoiceType") == 31))


def invoices(pos_lines: DataFrame) -> DataFrame:
    """Invoices with a goods line: Value (goods minus discounts), Units, Goods, Discount."""
    lines = _invoice_lines(pos_lines)
    g = F.col("__goods")
    inv = (lines.groupBy(*INVOICE)
           .agg(F.max(g.cast("int")).alias("__has_goods"),
                F.coalesce(F.sum(F.when(g, F.col("LocalAmount"))), F.lit(0)).alias("Goods"),
                F.coalesce(F.sum(F.when(~g, F.col("LocalAmount"))), F.lit(0)).alias("Discount"),
                F.coalesce(F.sum(F.when(g, F.coalesce("InvoiceQuantity", F.lit(0)))),
                           F.lit(0)).alias("Units")))
    return (inv.filter(F.col("__has_goods") == 1).drop("__has_goods")
            .withColumn("Value", (F.col("Goods") - F.col("Discount")).cast("decimal(38,2)")))


def daily_store_sales(pos_lines: DataFrame) -> DataFrame:
    """Goods, discounts, net amount, units, invoices and goods lines per store and day."""
    lines = _invoice_lines(pos_lines)
    g = F.col("__goods")
    zero = F.lit(0)
    return (lines.groupBy("Warehouse", pos_date("CreateDate").alias("Day"))
            .agg(F.coalesce(F.sum(F.when(g, F.col("LocalAmount"))), zero).cast("decimal(28,2)").alias("GoodsAmount"),
                 F.coalesce(F.sum(F.when(~g, F.col("LocalAmount"))), zero).cast("decimal(28,2)").alias("Discount"),
                 F.coalesce(F.sum(F.when(g, F.coalesce("InvoiceQuantity", zero))), zero)
                 .cast("decimal(22,2)").alias("Units"),
                 F.countDistinct(F.when(g, F.col("Company")), F.when(g, F.col("InvoiceNumber")))
                 .alias("Invoices"),
                 F.count(F.when(g, 1)).alias("Lines"))
            .withColumn("NetAmount", (F.col("GoodsAmount") - F.col("Discount")).cast("decimal(29,2)"))
            .select("Warehouse", "Day", "GoodsAmount", "Discount", "NetAmount", "Units", "Invoices",
                    "Lines"))


def basket_metrics_by_store_week(pos_lines: DataFrame) -> DataFrame:
    """Invoices, mean net value and mean units per invoice, per store and week."""
    inv = invoices(pos_lines)
    return (inv.groupBy("Warehouse", week_start(pos_date("CreateDate")).alias("Week"))
            .agg(F.count(F.lit(1)).alias("Invoices"),
                 F.avg(F.col("Value").cast("double")).alias("AvgValue"),
                 F.avg(F.col("Units").cast("double")).alias("AvgUnits")))


def discount_depth_by_store_week(pos_lines: DataFrame) -> DataFrame:
    """Share of goods value given as invoice discounts per store and week."""
    lines = _invoice_lines(pos_lines).filter(F.col("LocalAmount") != 0)
    g = F.col("__goods")
    inv = (lines.groupBy(*INVOICE)
           .agg(F.coalesce(F.sum(F.when(g, F.col("LocalAmount"))), F.lit(0)).alias("g"),
                F.coalesce(F.sum(F.when(~g, F.col("LocalAmount"))), F.lit(0)).alias("d"),
                F.max(g.cast("int")).alias("hg"), F.max((~g).cast("int")).alias("hd")))
    out = (inv.groupBy("Warehouse", week_start(pos_date("CreateDate")).alias("Week"))
           .agg(F.sum("g").cast("decimal(28,2)").alias("Goods"),
                F.sum("d").cast("decimal(28,2)").alias("Discount"),
                F.count(F.when((F.col("hg") == 1) & (F.col("hd") == 1), 1)).alias("DiscountedInvoices"),
                F.count(F.when(F.col("hg") == 1, 1)).alias("Invoices")))
    return (out.filter(F.col("Invoices") > 0)
            .withColumn("Depth", F.when(F.col("Goods") != 0,
                                        F.col("Discount").cast("double") / F.col("Goods").cast("double")))
            .select("Warehouse", "Week", "Goods", "Discount", "Depth", "DiscountedInvoices", "Invoices"))


def unbilled_invoices_report(pos_lines: DataFrame, billing_headers: DataFrame) -> DataFrame:
    """Invoices with goods that no billing header references, per store and day."""
    lines = _invoice_lines(pos_lines)
    g = F.col("__goods")
    inv = (lines.groupBy(*INVOICE)
           .agg(F.max(g.cast("int")).alias("hg"),
                F.coalesce(F.sum(F.when(g, F.col("LocalAmount"))), F.lit(0)).alias("amt"))
           .filter(F.col("hg") == 1))
    billed = (billing_headers.select(F.trim("XBLNR").alias("__x")).filter(F.col("__x").isNotNull())
              .distinct().withColumn("__billed", F.lit(True)))
    flagged = (inv.withColumn("__x", F.col("InvoiceNumber").cast("string"))
               .join(billed, "__x", "left")
               .withColumn("__unbilled", F.col("__billed").isNull()))
    return (flagged.groupBy("Warehouse", pos_date("CreateDate").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Invoices"),
                 F.count(F.when(F.col("__unbilled"), 1)).alias("Unbilled"),
                 F.coalesce(F.sum(F.when(F.col("__unbilled"), F.col("amt"))), F.lit(0))
                 .cast("decimal(28,2)").alias("UnbilledAmount")))


def _goods_units(pos_lines: DataFrame) -> DataFrame:
    return (pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))
            .withColumn("Warehouse", F.trim("Warehouse"))
            .withColumn("Units", F.coalesce("InvoiceQuantity", F.lit(0))))


def top_styles_per_store_week(pos_lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling styles per store and week by units (ties by style).

    Units are summed per item before the styles are joined, so an item sold everywhere
    brings one row per store and week to the join.
    """
    styles = latest_product_version(products).select("Company", "ItemNumber", "Specification1")
    per_item = (_goods_units(pos_lines)
                .groupBy("Warehouse", week_start(pos_date("CreateDate")).alias("Week"), "Company", "ItemNumber")
                .agg(F.sum("Units").alias("Units")))
    units = (per_item.join(styles, ["Company", "ItemNumber"])
             .filter(F.col("Specification1").isNotNull())
             .groupBy("Warehouse", "Week", F.col("Specification1").alias("Style"))
             .agg(F.sum("Units").cast("decimal(28,2)").alias("Units")))
    ranked = top_n_per_key(units, ["Warehouse", "Week"], [F.col("Units").desc(), F.col("Style").asc()], n)
    return ranked.select("Warehouse", "Week", F.col("Rank").cast("int").alias("Rank"), "Style", "Units")


def return_rate_by_style(pos_lines: DataFrame, return_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units returned against units sold per style over the whole period."""
    styles = latest_product_version(products).select(
        "Company", "ItemNumber", F.col("Specification1").alias("Style")).filter(
        F.col("Style").isNotNull())
    sold = (_goods_units(pos_lines).select("Company", "ItemNumber", F.col("Units").alias("s"),
                                           F.lit(0).cast("decimal(12,2)").alias("r")))
    returned = (return_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))
                .select("Company", F.col("ReturnItemNumber").alias("ItemNumber"),
                        F.lit(0).cast("decimal(12,2)").alias("s"),
                        F.coalesce("ReturnQuantity", F.lit(0)).alias("r")))
    per_item = (sold.unionByName(returned).groupBy("Company", "ItemNumber")
                .agg(F.sum("s").alias("s"), F.sum("r").alias("r")))
    out = (per_item.join(styles, ["Company", "ItemNumber"]).groupBy("Style")
           .agg(F.sum("s").cast("decimal(28,2)").alias("Sold"),
                F.sum("r").cast("decimal(28,2)").alias("Returned")))
    return (out.filter((F.col("Sold") != 0) | (F.col("Returned") != 0))
            .withColumn("ReturnRate", F.when(F.col("Sold") != 0,
                                             F.col("Returned").cast("double") / F.col("Sold").cast("double"))))


def weekly_sales_by_style(pos_lines: DataFrame, return_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly sold, returned and net units and net sales per company, style, colour, size.

    Lines are summed per week and item before the styles are joined.
    """
    styles = latest_product_version(products).select(
        "Company", "ItemNumber", F.col("Specification1").alias("Style"),
        F.col("DimensionX").alias("Colour"), F.col("DimensionY").alias("Size"))
    sale = F.col("Kind") == "sale"
    zero = F.lit(0)
    per_item = (net_unit_prices(pos_lines, return_lines)
                .groupBy(week_start(pos_date("CreateDate")).alias("Week"), "Company", "ItemNumber")
                .agg(F.sum(F.when(sale, F.col("Qty"))).alias("Sold"),
                     F.sum(F.when(~sale, F.col("Qty"))).alias("Returned"),
                     F.sum(F.when(sale, F.col("NetAmount")).otherwise(-F.col("NetAmount"))).alias("Net")))
    out = (per_item.join(styles, ["Company", "ItemNumber"], "left")
           .groupBy("Week", "Company", "Style", "Colour", "Size")
           .agg(F.coalesce(F.sum("Sold"), zero).cast("decimal(28,2)").alias("SoldUnits"),
                F.coalesce(F.sum("Returned"), zero).cast("decimal(28,2)").alias("ReturnedUnits"),
                F.coalesce(F.sum("Net"), F.lit(0.0)).alias("NetSales")))
    return out.select("Week", "Company", "Style", "Colour", "Size", "SoldUnits", "ReturnedUnits",
                      (F.col("SoldUnits") - F.col("ReturnedUnits")).cast("decimal(29,2)").alias("NetUnits"),
                      "NetSales")


def gross_margin_by_store_week(pos_lines: DataFrame, return_lines: DataFrame,
                               billing_headers: DataFrame, billing_items: DataFrame) -> DataFrame:
    """Weekly revenue of sold goods against their billed cost per store."""
    lines = net_unit_prices(pos_lines, return_lines).filter(F.col("Kind") == "sale")
    costs = (billing_costs(billing_headers, billing_items)
             .select(F.col("InvoiceNumber").alias("__doc"), "ItemNumber", "Warehouse", "UnitCost"))
    rev = (F.col("Qty") * F.col("UnitNetPrice")).cast("decimal(38,2)")
    joined = (lines.withColumn("__doc", F.col("DocNumber").cast("string"))
              .join(costs, ["__doc", "ItemNumber", "Warehouse"], "left")
              .withColumn("__rev", rev)
              .withColumn("__costed", F.col("UnitCost").isNotNull()))
    out = (joined.groupBy("Warehouse", week_start(pos_date("CreateDate")).alias("Week"))
           .agg(F.coalesce(F.sum("__rev"), F.lit(0)).cast("decimal(38,2)").alias("Revenue"),
                F.coalesce(F.sum("UnitCost"), F.lit(0)).cast("decimal(38,0)").alias("Cost"),
                F.count(F.when(F.col("__costed"), 1)).alias("CostedLines"),
                F.count(F.lit(1)).alias("Lines"),
                F.coalesce(F.sum(F.when(F.col("__costed"), F.col("__rev"))), F.lit(0)).alias("__crev")))
    return out.select("Warehouse", "Week", "Revenue", "Cost", "CostedLines", "Lines",
                      (F.col("__crev") - F.col("Cost")).cast("decimal(38,2)").alias("Margin"))


def abc_item_classification(pos_lines: DataFrame, return_lines: DataFrame,
                            a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Class A, B or C per item by cumulative share of net sales revenue.

    The cumulative share is a running total over all items in revenue order,
    computed bucket-wise (``running_share``) rather than in one task.
    """
    lines = net_unit_prices(pos_lines, return_lines).filter(F.col("Kind") == "sale")
    rev = (lines.groupBy("Company", "ItemNumber")
           .agg(F.sum((F.col("Qty") * F.col("UnitNetPrice")).cast("decimal(38,2)"))
                .cast("decimal(38,2)").alias("Revenue"))
           .filter(F.col("Revenue") > 0))
    ranked = running_share(rev, "Revenue", [F.col("Company").asc(), F.col("ItemNumber").asc()])
    share = F.col("Running").cast("double") / F.col("Total").cast("double")
    return (ranked.withColumn("Share", share)
            .withColumn("Class", F.when(F.col("Share") <= a_share, "A")
                        .when(F.col("Share") <= b_share, "B").otherwise("C"))
            .select("Company", "ItemNumber", "Revenue", "Share", "Class"))


def below_list_price_sales(pos_lines: DataFrame, return_lines: DataFrame,
                           price_list: DataFrame) -> DataFrame:
    """Sale lines whose net unit price is under half the list price net of VAT on
    their sale day (compared exactly as UnitNetPrice * 2.2 < SalesPrice)."""
    lines = net_unit_prices(pos_lines, return_lines).filter(F.col("Kind") == "sale")
    priced = list_price_on_sale_day(lines, price_list).filter(F.col("ListPrice").isNotNull())
    below = priced.filter(F.col("UnitNetPrice") * F.lit("2.2").cast("decimal(2,1)") < F.col("ListPrice"))
    return below.select("Company", "Warehouse", "CreateDate", "DocNumber", "ItemNumber", "UnitNetPrice",
                        "ListPrice",
                        (F.col("UnitNetPrice").cast("double") * 1.1 / F.col("ListPrice").cast("double"))
                        .alias("Ratio"))


# ---- jobs over a folder of tables ---------------------------------------

def run_net_unit_prices(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return net_unit_prices(t.pos_lines, t.return_lines).drop("NetAmount")


def run_billing_cost_lookup(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    t = Tables(spark, tables)
    return billing_cost_lookup(t.billing_headers, t.billing_items, as_of)


def run_weekly_sales_feed(spark: SparkSession, tables: str, as_of="2024-03-13",
                          out: str | None = None) -> DataFrame:
    """Build the feed, export it as tab-separated text with a header, return it.

    The feed is written as a table first, and that table is exported and returned, so
    it is computed once and every run reads the tables as they are then."""
    feed = materialize(weekly_sales_feed(Tables(spark, tables), as_of), "feed_rows")
    write_delimited(feed, out or scratch_dir(spark, "weekly_sales_feed"), "\t", True)
    return feed


def run_weekly_sales_feed_unmatched(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    return weekly_sales_feed_unmatched(Tables(spark, tables), as_of)


def run_daily_store_sales(spark: SparkSession, tables: str) -> DataFrame:
    return daily_store_sales(Tables(spark, tables).pos_lines)


def run_basket_metrics_by_store_week(spark: SparkSession, tables: str) -> DataFrame:
    return basket_metrics_by_store_week(Tables(spark, tables).pos_lines)


def run_discount_depth_by_store_week(spark: SparkSession, tables: str) -> DataFrame:
    return discount_depth_by_store_week(Tables(spark, tables).pos_lines)


def run_unbilled_invoices_report(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return unbilled_invoices_report(t.pos_lines, t.billing_headers)


def run_top_styles_per_store_week(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return top_styles_per_store_week(t.pos_lines, t.products)


def run_return_rate_by_style(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return return_rate_by_style(t.pos_lines, t.return_lines, t.products)


def run_weekly_sales_by_style(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return weekly_sales_by_style(t.pos_lines, t.return_lines, t.products)


def run_gross_margin_by_store_week(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return gross_margin_by_store_week(t.pos_lines, t.return_lines, t.billing_headers, t.billing_items)


def run_abc_item_classification(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return abc_item_classification(t.pos_lines, t.return_lines)


def run_below_list_price_sales(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return below_list_price_sales(t.pos_lines, t.return_lines, t.price_list)
