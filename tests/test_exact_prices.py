"""Net unit prices against exact fractions, and feeds that follow their tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from stockroom.operators.discounts import allocate_discount
from stockroom.plans.footfall import run_weekly_footfall_feed

LINES = ("Company int, Warehouse string, CreateDate int, DocNumber bigint, ItemNumber string, "
         "Quantity decimal(12,2), InvoiceType int, Amount decimal(18,2)")


def _prices(spark, lines):
    rows = [(1, "100", 20240301, doc, item, q if q is None else Decimal(q), kind, Decimal(a))
            for doc, item, q, kind, a in lines]
    return {(r.DocNumber, r.ItemNumber): int(r.UnitNetPrice)
            for r in allocate_discount(spark.createDataFrame(rows, LINES)).collect()}


def _half_away(x: Fraction) -> int:
    size = int(abs(x) + Fraction(1, 2))
    return -size if x < 0 else size


def test_halves_and_large_discounts(spark):
    found = _prices(spark, [
        (1, "A", "4", 31, 300), (1, "B", "1", 31, 600), (1, "DISC", "1", 35, 735),  # A: exactly 12.5
        (2, "A", "1", 31, 100), (2, "DISC", "1", 35, 150_000),
        (3, "A", "1", 31, 100), (3, "A", "1", 31, -100),  # goods worth nothing
        (4, "A", None, 31, 100), (4, "B", "0", 31, 100)])
    assert found == {(1, "A"): 13, (1, "B"): 100, (2, "A"): -136273, (3, "A"): 0, (4, "A"): 0, (4, "B"): 0}


def test_random_invoices(spark):
    rng = random.Random(3)
    lines = []
    for doc in range(300):
        for _ in range(rng.randint(1, 6)):
            lines.append((doc, rng.choice("ABC"), str(rng.choice([1, 2, 3, 4, "2.5"])), 31, rng.randint(1, 9999) * 11))
        lines += [(doc, "DISC", "1", 35, rng.randint(1, 50_000))] * rng.randint(0, 2)
    expected = {}
    for doc in range(300):
        own = [line for line in lines if line[0] == doc]
        goods = sum(line[4] for line in own if line[3] == 31)
        off = sum(line[4] for line in own if line[3] == 35)
        for item in {line[1] for line in own if line[3] == 31}:
            net = sum(Fraction(line[4]) / Fraction(line[2]) for line in own if line[1] == item and line[3] == 31)
            expected[doc, item] = _half_away(net * Fraction(goods - off, goods) / Fraction("1.1"))
    assert _prices(spark, lines) == expected


def test_feed_follows_its_tables(spark, tmp_path):
    reading = [("100", dt.datetime(2024, 3, 5, 12), 7)]
    spark.createDataFrame([("100", "100", True)], "StoreCode string, ShopNo string, Active boolean").write.parquet(
        f"{tmp_path}/stores.parquet")
    for copies in (1, 2):
        (spark.createDataFrame(reading * copies, "ShopNo string, TrafficDate timestamp_ntz, InCount int")
         .write.mode("overwrite").parquet(f"{tmp_path}/footfall.parquet"))
        out = f"{tmp_path}/export{copies}"
        feed = run_weekly_footfall_feed(spark, str(tmp_path), out=out)
        assert feed.agg(F.sum("Incoming")).first()[0] == 7 * copies
        assert any(row.value.endswith(f"\t{7 * copies}") for row in spark.read.text(out).collect())
