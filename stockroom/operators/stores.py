"""Resolve store codes to shops.

A shop's ``StoreCode`` may hold one code or a comma list (``1021,1029``), and
sales, prices and door counters name stores by a code that the shop's code
*contains*: code ``102`` reaches the shops coded ``102``, ``1021`` and
``1021,1029``; the empty code reaches every active shop.

Containment is a theta join, which Spark could only run as a nested loop.
Instead every active shop's code is exploded into all of its substrings
(a code of length L has at most L(L+1)/2 + 1), which turns containment into an
equi-join on the substring: exact, distributed and without any broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every substring of column ``c``, the empty string included.
_SUBSTRINGS = (
    "array_distinct(flatten(transform(sequence(0, length(c)), "
    "i -> transform(sequence(i, length(c)), j -> substring(c, i + 1, j - i)))))"
)


def active_stores(stores: DataFrame) -> DataFrame:
    """Active shops with the trimmed code: columns StoreCode (trimmed), ShopNo (as stored)."""
    return (stores.filter(F.col("Active"))
            .select(F.trim("StoreCode").alias("StoreCode"), F.col("ShopNo")))


def shop_code_map(stores: DataFrame, trim_shop: bool = False) -> DataFrame:
    """Every (Code, ShopNo) such that the active shop's trimmed code contains Code.

    Joining facts on ``Code = trimmed fact code`` gives exactly the containment
    matches; NULL fact codes match nothing.  ShopNo is kept as stored unless
    ``trim_shop``.
    """
    shop = F.trim("ShopNo") if trim_shop else F.col("ShopNo")
    return (active_stores(stores)
            .select(F.col("StoreCode").alias("c"), shop.alias("ShopNo"))
            .select(F.explode(F.expr(_SUBSTRINGS)).alias("Code"), "ShopNo")
            .distinct())


def shop_by_equal_code(stores: DataFrame) -> DataFrame:
    """Active shops matched by equality of the trimmed code: (Code, ShopNo)."""
    return active_stores(stores).select(F.col("StoreCode").alias("Code"), "ShopNo").distinct()


def match_shops(facts: DataFrame, code_col: str, stores: DataFrame, shop_alias: str = "ShopNo",
                trim_shop: bool = False) -> DataFrame:
    """Inner-join facts to every shop whose code contains the fact's trimmed code."""
    mapping = shop_code_map(stores, trim_shop).withColumnRenamed("ShopNo", shop_alias)
    return (facts.withColumn("__code", F.trim(F.col(code_col)))
            .join(mapping, F.col("__code") == mapping["Code"])
            .drop("__code", "Code"))
