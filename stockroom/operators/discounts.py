"""Invoice discount allocation.

A point-of-sale invoice has goods lines (type 31) and invoice-discount lines
(type 35, positive amounts).  The discount is spread over the goods lines in
proportion to their amounts: a goods line of amount ``a`` and quantity ``q``
nets ``a - a*D/T`` (T the invoice's goods total, D its discount total), and its
unit price without VAT is that divided by ``q`` and by 1.1.  Per invoice and
item the unit prices of its lines are *summed* (an item on two lines adds two
unit prices), then rounded half away from zero.

Algebraically the per-item sum is ``(T-D)/T / 1.1 * sum(a/q)``, so lines are
first summed per invoice, item and quantity, and the invoice totals are a window
over those sums; no line-level window or self-join is needed.  The sum is kept as
one fraction of whole numbers and divided last, so rounding sees the exact value.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOODS = 31
DISCOUNT = 35
DOC_KEY = ["Company", "Warehouse", "CreateDate", "DocNumber"]


def sale_lines(pos_lines: DataFrame) -> DataFrame:
    """Point-of-sale lines eligible for the feeds: goods and discount types, a
    non-zero amount and no lot number.  Normalised columns (see ``DOC_KEY``)."""
    return (pos_lines
            .filter(F.col("InvoiceType").isin(GOODS, DISCOUNT) & (F.col("LocalAmount") != 0)
                    & (F.col("LotNumber").isNull() | (F.col("LotNumber") == "")))
            .select("Company", F.trim("Warehouse").alias("Warehouse"), "CreateDate",
                    F.col("InvoiceNumber").alias("DocNumber"), "ItemNumber",
                    F.col("InvoiceQuantity").alias("Quantity"), "InvoiceType",
                    F.col("LocalAmount").alias("Amount")))


def return_lines_eligible(return_lines: DataFrame) -> DataFrame:
    """Sales-return lines eligible for the feeds (no lot rule), normalised."""
    return (return_lines
            .filter(F.col("InvoiceType").isin(GOODS, DISCOUNT) & (F.col("LocalAmount") != 0))
            .select("Company", F.trim("Warehouse").alias("Warehouse"), "CreateDate",
                    F.col("SalesReturnNumber").alias("DocNumber"),
                    F.col("ReturnItemNumber").alias("ItemNumber"),
                    F.col("ReturnQuantity").alias("Quantity"), "InvoiceType",
                    F.col("LocalAmount").alias("Amount")))


WHOLE = "decimal(38,0)"


def _hundredths(amount: Column) -> Column:
    return (amount * 100).cast(WHOLE)


def _product(*factors: Column) -> Column:
    """The product of whole numbers, NULL beyond 38 digits."""
    result = factors[0]
    for factor in factors[1:]:
        result = F.try_multiply(result, factor.cast(WHOLE)).cast(WHOLE)
    return result


def _rounded_quotient(top: Column, bottom: Column) -> Column:
    """``top / bottom`` of whole numbers, rounded half away from zero on the exact remainder."""
    twice = _product(F.abs(bottom), F.lit(2))
    raised = F.try_add(_product(F.abs(top), F.lit(2)), F.abs(bottom)).cast(WHOLE)
    size = F.try_divide(raised - F.try_mod(raised, twice), twice).cast("decimal(36,0)")
    return F.when((top < 0) != (bottom < 0), -size).otherwise(size)


def allocate_discount(lines: DataFrame, vat: str = "1.1") -> DataFrame:
    """Net quantity and unit price per document and item.

    ``lines`` has the normalised columns of ``sale_lines``.  Returns DOC_KEY,
    ItemNumber, Qty decimal(22,2), UnitNetPrice decimal(36,0) and NetAmount
    (double: the discounted amount before VAT removal, unrounded).

    Lines are summed per document, item and quantity first, which leaves one
    fraction per distinct quantity to add up; the document totals T and D come from
    a window over the items, so lines are scanned once and never joined back.  Where
    the fraction needs more than 38 digits, the price is computed in doubles.
    """
    goods = F.col("InvoiceType") == GOODS
    disc = F.col("InvoiceType") == DISCOUNT
    # Both sums and the window are per document, so one shuffle by document serves all three.
    per_quantity = (lines.repartition(*DOC_KEY).groupBy(*DOC_KEY, "ItemNumber", "Quantity")
                    .agg(F.sum(F.when(goods, F.col("Quantity"))).alias("Qty"),
                         F.sum(F.when(goods, F.col("Amount"))).alias("Amount"),
                         F.sum(F.when(disc, F.col("Amount"))).alias("Disc"),
                         F.max(goods).alias("HasGoods")))
    priced = F.col("HasGoods") & (F.col("Quantity") != 0)
    per_item = (per_quantity.groupBy(*DOC_KEY, "ItemNumber")
                .agg(F.sum("Qty").alias("Qty"), F.sum("Amount").alias("SumA"), F.sum("Disc").alias("Disc"),
                     F.max("HasGoods").alias("HasGoods"),
                     F.sum(F.when(priced, F.col("Amount").cast("double") / F.col("Quantity").cast("double")))
                     .alias("__about"),
                     F.collect_list(F.when(priced, F.struct(_hundredths(F.col("Amount")).alias("a"),
                                                            _hundredths(F.col("Quantity")).alias("q"))))
                     .alias("__parts")))
    doc = Window.partitionBy(*DOC_KEY)
    added = F.aggregate(
        "__parts", F.struct(F.lit(0).cast(WHOLE).alias("n"), F.lit(1).cast(WHOLE).alias("d")),
        lambda total, part: F.struct(
            F.try_add(_product(total["n"], part["q"]), _product(part["a"], total["d"])).cast(WHOLE).alias("n"),
            _product(total["d"], part["q"]).alias("d")))
    tax = Fraction(vat)
    left, goods_total = F.col("__t") - F.col("__d"), F.col("__t")
    exact = _rounded_quotient(
        _product(F.col("__sum.n"), _hundredths(left), F.lit(tax.denominator)),
        _product(F.col("__sum.d"), _hundredths(goods_total), F.lit(tax.numerator)))
    about = F.round(F.col("__about") * F.col("__r") / float(tax), 0).try_cast("decimal(36,0)")
    return (per_item.withColumn("__t", F.sum("SumA").over(doc))
            .withColumn("__d", F.coalesce(F.sum("Disc").over(doc), F.lit(0)))
            .filter("HasGoods")
            .withColumn("__sum", added)
            .withColumn("__r", F.try_divide(left.cast("double"), goods_total.cast("double")))
            .select(*DOC_KEY, "ItemNumber", F.col("Qty").cast("decimal(22,2)").alias("Qty"),
                    F.when(goods_total != 0, F.coalesce(exact, about)).alias("UnitNetPrice"),
                    (F.col("SumA").cast("double") * F.col("__r")).alias("NetAmount"))
            .withColumn("UnitNetPrice", F.coalesce("UnitNetPrice", F.lit(0)).cast("decimal(36,0)")))
