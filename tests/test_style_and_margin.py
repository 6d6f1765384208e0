"""Weekly sales by style, store margins and sales below list price against plain loops.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from stockroom.plans.sales import below_list_price_sales, gross_margin_by_store_week, weekly_sales_by_style

from .test_hand_cases import POS_SCHEMA, PRICE_SCHEMA, RET_SCHEMA

PRODUCTS = ("Company int, ItemNumber string, BusinessArea string, CreateDate int, Specification1 string, "
            "DimensionX string, DimensionY string")
STYLES = {"A": ("shirt", "red", "M"), "B": ("shirt", "red", "M"), "C": ("shoe", "black", "40")}  # D has none


def _documents(seed: int, count: int):
    """Made-up invoices: (store, day, number, goods lines (item, quantity, amount), discount)."""
    rng = random.Random(seed)
    for number in range(count):
        goods = [(rng.choice("ABCD"), rng.randint(1, 4), rng.randint(1, 99) * 1000) for _ in range(rng.randint(1, 5))]
        yield rng.choice(["1001", "1002"]), rng.choice([20240303, 20240304, 20240310, 20240311]), number, goods, \
            rng.choice([0, 500, 1500])


def _rows(documents, *lot):
    for store, day, number, goods, discount in documents:
        for item, quantity, amount in goods:
            yield 110, item, store, day, number, Decimal(quantity), 31, Decimal(amount), *lot
        if discount:
            yield 110, "DISC", store, day, number, Decimal(1), 35, Decimal(discount), *lot


def _monday(day: int) -> dt.date:
    date = dt.datetime.strptime(str(day), "%Y%m%d").date()
    return date - dt.timedelta(days=date.weekday())


def _prices(documents):
    """(store, day, number, item, quantity, unit price, net amount) by plain fractions."""
    for store, day, number, goods, discount in documents:
        left = 1 - Fraction(discount, sum(amount for _, _, amount in goods))
        for item in {line[0] for line in goods}:
            own = [line for line in goods if line[0] == item]
            unit = sum(Fraction(amount, quantity) for _, quantity, amount in own) * left / Fraction("1.1")
            yield store, day, number, item, sum(q for _, q, _ in own), int(unit + Fraction(1, 2)), \
                sum(amount for *_, amount in own) * left


@pytest.fixture(scope="module")
def sold():
    return list(_documents(1, 200))


def test_weekly_sales_by_style(spark, sold):
    returned = list(_documents(2, 60))
    products = spark.createDataFrame([(110, item, "10", 20240101, *style) for item, style in STYLES.items()], PRODUCTS)
    expected = defaultdict(lambda: [0, 0, Fraction(0)])
    for place, sign, documents in ((0, 1, sold), (1, -1, returned)):
        for _, day, _, item, quantity, _, net in _prices(documents):
            row = expected[_monday(day), *STYLES.get(item, (None,) * 3)]
            row[place] += quantity
            row[2] += sign * net
    found = weekly_sales_by_style(spark.createDataFrame(_rows(sold, None), POS_SCHEMA),
                                  spark.createDataFrame(_rows(returned), RET_SCHEMA), products).collect()
    assert {(r.Week, r.Style, r.Colour, r.Size): (r.SoldUnits, r.ReturnedUnits, r.NetUnits) for r in found} == {
        key: (s, r, s - r) for key, (s, r, _) in expected.items()}
    for r in found:
        assert r.NetSales == pytest.approx(float(expected[r.Week, r.Style, r.Colour, r.Size][2]))


def test_gross_margin_by_store_week(spark, sold):
    # Every second invoice was billed, at 10 a unit number; an older billing line of the same item does not count.
    headers = [(str(n), "05.03.2024", f" {n}") for _, _, n, *_ in sold if n % 2 == 0]
    items = [(str(n), item, store, date, cost) for store, _, n, goods, _ in sold if n % 2 == 0
             for item in {line[0] for line in goods} for date, cost in (("05.03.2024", f"{n * 10}"), ("01.03.2024", "999,999"))]
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for store, day, number, _, quantity, unit, _ in _prices(sold):
        billed = number % 2 == 0
        for i, value in enumerate((quantity * unit, billed * number * 10, billed, 1,
                                   billed * (quantity * unit - number * 10))):
            expected[store, _monday(day)][i] += value
    found = gross_margin_by_store_week(
        spark.createDataFrame(_rows(sold, None), POS_SCHEMA), spark.createDataFrame([], RET_SCHEMA),
        spark.createDataFrame(headers, "VBELN string, FKDAT string, XBLNR string"),
        spark.createDataFrame(items, "VBELN string, MATNR string, WERKS string, PRSDT string, WAVWR string"))
    assert {(r.Warehouse, r.Week): [r.Revenue, r.Cost, r.CostedLines, r.Lines, r.Margin] for r in found.collect()} == expected


def test_sales_below_half_the_list_price(spark, sold):
    # The price of A doubles on 10 March; C is listed at one store only.
    prices = [("A", store, valid, price) for store in ("1001", "1002") for valid, price in ((20240101, 60_000), (20240310, 120_000))]
    prices.append(("C", "1001", 20240101, 80_000))
    listed = {(item, store, day): max((v, p) for i, s, v, p in prices if (i, s) == (item, store) and v <= day)[1]
              for item, store in {p[:2] for p in prices} for day in (20240303, 20240304, 20240310, 20240311)}
    expected = {(number, item): (unit, listed[item, store, day]) for store, day, number, item, _, unit, _ in _prices(sold)
                if (item, store, day) in listed and Fraction(unit) * Fraction("2.2") < listed[item, store, day]}
    found = below_list_price_sales(
        spark.createDataFrame(_rows(sold, None), POS_SCHEMA), spark.createDataFrame([], RET_SCHEMA),
        spark.createDataFrame([(110, item, store, None, valid, valid, 0, Decimal(price)) for item, store, valid, price in prices],
                              PRICE_SCHEMA)).collect()
    assert expected and {(r.DocNumber, r.ItemNumber): (r.UnitNetPrice, r.ListPrice) for r in found} == expected
