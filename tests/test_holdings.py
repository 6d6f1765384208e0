"""First-in-first-out age of stock against a plain loop, and availability against a count of days."""

from __future__ import annotations

import datetime as dt
import random

from stockroom.plans.holdings import stock_age_by_receipt, stock_availability_by_store_month
from stockroom.sources.tables import MOVEMENT_HEADER_COLUMNS, MOVEMENT_LINE_COLUMNS

END = dt.date(2024, 2, 29)
BALANCE = "MATNR string, BWKEY string, LFGJA string, LFMON string, LBKUM string, SALK3 string"


def tables(spark, opening, moves):
    """Balances of November 2023 and movement lines ``(item, day, units)`` with their own dates."""
    base = dict.fromkeys(MOVEMENT_LINE_COLUMNS)
    lines = [tuple((base | {
        "MBLNR": str(i), "MJAHR": "2024", "ZEILE": "1", "MATNR": item, "WERKS": "S1", "SHKZG": "S" if units > 0 else "H",
        "MENGE": str(abs(units)), "DMBTR": "0", "HSDAT": day.strftime("%d.%m.%Y")}).values()) for i, (item, day, units) in enumerate(moves)]
    text = lambda names: ", ".join(f"{name} string" for name in names)
    return (spark.createDataFrame([(item, "S1", "2023", "11", str(units), "0") for item, units in opening.items()], BALANCE),
            spark.createDataFrame(lines + lines[:3], text(MOVEMENT_LINE_COLUMNS)),
            spark.createDataFrame([], text(MOVEMENT_HEADER_COLUMNS)))


def aged(spark, opening, moves):
    rows = stock_age_by_receipt(*tables(spark, opening, moves), as_of=END + dt.timedelta(days=13)).collect()
    return {(r.ItemNumber, r.ReceiptDate): (int(r.Remaining), r.AgeDays) for r in rows}


def test_latest_receipts_remain(spark):
    moves = [("7", dt.date(2024, 2, 20), 4), ("7", dt.date(2024, 1, 5), 9), ("7", dt.date(2024, 2, 21), -3)]
    assert aged(spark, {"007": 0}, moves) == {("7", dt.date(2024, 2, 20)): (4, 9), ("7", dt.date(2024, 1, 5)): (6, 55)}


def test_random_holdings(spark):
    rng = random.Random(5)
    opening = {str(i): rng.randint(-5, 20) for i in range(1, 30)}
    moves = [(rng.choice([*opening, "99"]), dt.date(2023, 12, 1) + dt.timedelta(days=rng.randint(0, 110)), rng.randint(-6, 9) or 1)
             for _ in range(500)]
    want = {}
    for item, units in opening.items():
        mine = sorted(((day, n) for name, day, n in moves if name == item and day <= END), reverse=True)
        left = held = units + sum(n for _, n in mine)
        for day, n in mine:
            if n > 0 and left > 0:
                taken = want.get((item, day), (0,))[0]
                want[item, day] = taken + min(n, left), (END - day).days
                left -= min(n, left)
        if held > 0 and left > 0:
            want[item, None] = left, None
    assert aged(spark, opening, moves) == want

    days = {}
    for item, units in opening.items():
        for n in range(91):
            day = dt.date(2023, 12, 1) + dt.timedelta(days=n)
            level = units + sum(change for name, at, change in moves if name == item and at <= day)
            seen = days.setdefault(day.replace(day=1), [0, 0])
            seen[0], seen[1] = seen[0] + 1, seen[1] + (level <= 0)
    rows = stock_availability_by_store_month(*tables(spark, opening, moves), as_of="2024-03-01").collect()
    assert {r.Month: [r.ItemDays, r.OutDays] for r in rows} == days
    assert all(abs(r.Availability - (1 - r.OutDays / r.ItemDays)) < 1e-12 for r in rows)
