"""Hand-worked cases: small inputs built here, expected values worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.functions import (
    amount, erp_date, last_week, month_start, prior_month_end, quantity,
)
from stockroom.operators.stores import shop_code_map
from stockroom.plans.balances import balance_period_gaps, rebuild_balances, roll_forward_balances
from stockroom.plans.footfall import weekly_footfall_feed
from stockroom.plans.sales import net_unit_prices
from stockroom.plans.stock import stock_on_hand_feed
from stockroom.sources.tables import MOVEMENT_HEADER_COLUMNS, MOVEMENT_LINE_COLUMNS, VALUATION_COLUMNS

POS_SCHEMA = ("Company int, ItemNumber string, Warehouse string, CreateDate int, InvoiceNumber bigint, "
              "InvoiceQuantity decimal(12,2), InvoiceType int, LocalAmount decimal(18,2), LotNumber string")
RET_SCHEMA = ("Company int, ReturnItemNumber string, Warehouse string, CreateDate int, SalesReturnNumber bigint, "
              "ReturnQuantity decimal(12,2), InvoiceType int, LocalAmount decimal(18,2)")
PRICE_SCHEMA = ("Company int, ItemNumber string, Entitycode1 string, SalesCampaign string, ValidFrom int, "
                "CreateDate int, CreateTime int, SalesPrice decimal(18,2)")
STORE_SCHEMA = "StoreCode string, ShopNo string, Active boolean"


def strings(columns):
    return ", ".join(f"`{c}` string" for c in columns)


def line(**values):
    return tuple(values.get(c) for c in MOVEMENT_LINE_COLUMNS)


def header(**values):
    return tuple(values.get(c) for c in MOVEMENT_HEADER_COLUMNS)


def balance(**values):
    return tuple(values.get(c) for c in VALUATION_COLUMNS)


@pytest.mark.parametrize("as_of, week, start, end", [
    ("2024-03-13", ("2024-03-04", "2024-03-10"), "2024-03-01", "2024-02-29"),
    ("2024-03-10", ("2024-02-26", "2024-03-03"), "2024-03-01", "2024-02-29"),
    ("2024-03-01", ("2024-02-19", "2024-02-25"), "2024-02-01", "2024-02-29"),
])
def test_calendar(as_of, week, start, end):
    d = dt.date.fromisoformat
    assert last_week(as_of) == (d(week[0]), d(week[1]))
    assert month_start(as_of) == d(start)
    assert prior_month_end(as_of) == d(end)


def test_number_text(spark):
    rows = [("1,234.50",), ("1,200-",), ("-5",), ("abc",), (None,), ("1.500",), ("2.500-",), ("0.4999999",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select("t", amount("t", "anywhere").alias("a"), amount("t", "ignore").alias("i"),
                    amount("t", "leading").alias("l"), quantity("t", "anywhere").alias("q")).collect()
    got = {r["t"]: (int(r["a"]), int(r["i"]), int(r["l"]), int(r["q"])) for r in out}
    assert got["1,234.50"] == (123450, 123450, 123450, 1235)
    assert got["1,200-"] == (-1200, 1200, 0, -1200)
    assert got["-5"] == (-5, 5, -5, -5)
    assert got["abc"] == (0, 0, 0, 0)
    assert got[None] == (0, 0, 0, 0)
    assert got["1.500"][3] == 2
    assert got["2.500-"][3] == -3
    assert got["0.4999999"][3] == 0


def test_erp_dates(spark):
    df = spark.createDataFrame([("01.02.2024",), ("1.2.2024",), ("30.02.2024",), ("00.00.0000",), ("",), (None,),
                                (" 15.03.2024 ",)], "t string")
    got = [r[0] for r in df.select(erp_date("t")).collect()]
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 2, 1), None, None, None, None, dt.date(2024, 3, 15)]


def test_discount_allocation(spark):
    pos = spark.createDataFrame([
        (110, "A", "1001", 20240305, 1, Decimal("2"), 31, Decimal("220000"), None),
        (110, "B", "1001 ", 20240305, 1, Decimal("1"), 31, Decimal("330000"), ""),
        (110, "DISC", "1001", 20240305, 1, Decimal("1"), 35, Decimal("55000"), None),
        # the same invoice split into two lines of item A: unit prices add up
        (110, "A", "1001", 20240306, 2, Decimal("1"), 31, Decimal("110000"), None),
        (110, "A", "1001", 20240306, 2, Decimal("1"), 31, Decimal("110000"), None),
        (110, "B", "1001", 20240306, 2, Decimal("1"), 31, Decimal("330000"), None),
        (110, "DISC", "1001", 20240306, 2, Decimal("1"), 35, Decimal("55000"), None),
        # a line with a lot number is not a feed sale
        (110, "C", "1001", 20240306, 3, Decimal("1"), 31, Decimal("99000"), "LOT1"),
    ], POS_SCHEMA)
    rets = spark.createDataFrame([
        (110, "A", "1001", 20240305, 9, Decimal("2"), 31, Decimal("220000")),
        (110, "B", "1001", 20240305, 9, Decimal("1"), 31, Decimal("330000")),
        (110, "DISC", "1001", 20240305, 9, Decimal("1"), 35, Decimal("55000")),
    ], RET_SCHEMA)
    out = {(r["Kind"], r["DocNumber"], r["ItemNumber"]): (r["Qty"], r["UnitNetPrice"])
           for r in net_unit_prices(pos, rets).collect()}
    assert out[("sale", 1, "A")] == (Decimal("2.00"), Decimal("90000"))
    assert out[("sale", 1, "B")] == (Decimal("1.00"), Decimal("270000"))
    assert out[("return", 9, "A")] == (Decimal("2.00"), Decimal("90000"))
    assert out[("return", 9, "B")] == (Decimal("1.00"), Decimal("270000"))
    assert out[("sale", 2, "A")] == (Decimal("2.00"), Decimal("180000"))
    assert ("sale", 3, "C") not in out


def test_balances_behind_the_closed_month(spark):
    lines = spark.createDataFrame([
        line(MBLNR="1", MJAHR="2024", ZEILE=zeile, BWART="101", MATNR="7", WERKS="1001", SHKZG="S", MENGE="1.000", DMBTR="5")
        for zeile in ("0001", "0001", "0002")], strings(MOVEMENT_LINE_COLUMNS))
    headers = spark.createDataFrame([tuple({"MBLNR": "1", "MJAHR": "2024", "BUDAT": "10.02.2024", "BLDAT": "10.02.2024",
                                            "CPUDT": "10.02.2024", "CPUTM": "10:00:00"}.get(c)
                                           for c in MOVEMENT_HEADER_COLUMNS)], strings(MOVEMENT_HEADER_COLUMNS))
    balances = spark.createDataFrame([
        tuple({"MATNR": item, "BWKEY": "1001 ", "LFGJA": "2023" if month == "12" else "2024", "LFMON": month,
               "LBKUM": "1", "SALK3": "1"}.get(c) for c in VALUATION_COLUMNS)
        for item, month in (("007", "12"), ("7", "1"), ("7", "02"), ("8", "01"), ("8", "01"), ("9", "13"))],
        strings(VALUATION_COLUMNS))
    got = balance_period_gaps(balances, lines, headers, "2024-03-13").collect()
    assert sorted(map(tuple, got)) == [("7", "1001", 2023, 12, 2, 2), ("7", "1001", 2024, 1, 1, 2),
                                       ("8", "1001", 2024, 1, 1, 0), ("8", "1001", 2024, 1, 1, 0)]


def test_store_containment(spark):
    stores = spark.createDataFrame([
        ("102", "S102", True), ("1021", "S1021", True), ("1021,1029", "SX", True), ("1029", "SY", True),
        ("1%2", "SP", True), ("3001", "OFF", False)], STORE_SCHEMA)
    m = shop_code_map(stores)
    shops = {r["ShopNo"] for r in m.filter(F.col("Code") == "102").collect()}
    assert shops == {"S102", "S1021", "SX", "SY"}  # 1029 contains 102 as well
    assert {r["ShopNo"] for r in m.filter(F.col("Code") == "1021").collect()} == {"S1021", "SX"}
    everyone = {r["ShopNo"] for r in m.filter(F.col("Code") == "").collect()}
    assert everyone == {"S102", "S1021", "SX", "SY", "SP"}
    assert {r["ShopNo"] for r in m.filter(F.col("Code") == "1%2").collect()} == {"SP"}
    assert m.filter(F.col("Code") == "1_2").count() == 0
    assert m.filter(F.col("Code") == "3001").count() == 0


def test_footfall_feed(spark):
    stores = spark.createDataFrame([("1021,1029", "X", True), ("1029", "Y", True)], STORE_SCHEMA)
    ts = dt.datetime
    readings = spark.createDataFrame([
        ("1021", ts(2024, 3, 5, 7, 59), 4), ("1021", ts(2024, 3, 5, 8, 0), 5), ("1029", ts(2024, 3, 5, 12, 0), 7),
        (" 1029 ", ts(2024, 3, 5, 13, 0), None), (None, ts(2024, 3, 5, 13, 0), 3),
        ("1021", ts(2024, 3, 11, 9, 0), 100)],
        "ShopNo string, TrafficDate timestamp_ntz, InCount int")
    got = {(r["Date"], r["LocationCode"]): r["Incoming"]
           for r in weekly_footfall_feed(readings, stores, "2024-03-13").collect()}
    assert got == {("2024-03-05", "X"): 12, ("2024-03-05", "Y"): 7}


MOVES_HEADERS = [
    header(MBLNR="1", MJAHR="2023", BLDAT="31.12.2023", BUDAT="31.12.2023", CPUDT="31.12.2023", CPUTM="10:00:00"),
    header(MBLNR="2", MJAHR="2024", BLDAT="15.01.2024", BUDAT="15.01.2024", CPUDT="15.01.2024", CPUTM="10:00:00"),
    header(MBLNR="3", MJAHR="2024", BLDAT="29.02.2024", BUDAT="29.02.2024", CPUDT="29.02.2024", CPUTM="10:00:00"),
    header(MBLNR="4", MJAHR="2024", BLDAT="01.03.2024", BUDAT="01.03.2024", CPUDT="01.03.2024", CPUTM="10:00:00"),
]
MOVES_LINES = [
    line(MBLNR="1", MJAHR="2023", ZEILE="0001", BWART="701", MATNR="000000000000000042", WERKS="1001",
         SHKZG="S", MENGE="9.000", DMBTR="900"),
    line(MBLNR="2", MJAHR="2024", ZEILE="0001", BWART="701", MATNR="42", WERKS="1001 ", SHKZG="S",
         MENGE="5.000", DMBTR="500"),
    line(MBLNR="3", MJAHR="2024", ZEILE="0001", BWART="251", MATNR="0042", WERKS="1001", SHKZG="H",
         MENGE="2.000", DMBTR="200"),
    line(MBLNR="4", MJAHR="2024", ZEILE="0001", BWART="701", MATNR="42", WERKS="1001", SHKZG="S",
         MENGE="7.000", DMBTR="700"),
]


def _moves(spark):
    return (spark.createDataFrame(MOVES_LINES, strings(MOVEMENT_LINE_COLUMNS)),
            spark.createDataFrame(MOVES_HEADERS, strings(MOVEMENT_HEADER_COLUMNS)))


def test_roll_forward(spark):
    lines, headers = _moves(spark)
    bal = spark.createDataFrame([balance(MATNR="000000000000000042", BWKEY="1001", LFGJA="2023", LFMON="12",
                                         LBKUM="10.000", SALK3="1,000")], strings(VALUATION_COLUMNS))
    row = roll_forward_balances(bal, lines, headers, "2024-03-13").collect()[0]
    assert (row["LFGJA"], row["LFMON"], row["LBKUM"], row["SALK3"]) == (2024, 2, Decimal(13), Decimal(1300))
    # a second run changes nothing
    again = roll_forward_balances(bal, lines.union(lines), headers, "2024-03-13").collect()[0]
    assert again["LBKUM"] == Decimal(13)


def test_rebuild_from_batch(spark):
    lines, headers = _moves(spark)
    bal = spark.createDataFrame([balance(MATNR="42", BWKEY="1001", LFGJA="2023", LFMON="12", LBKUM="10.000",
                                         SALK3="1,000"),
                                 balance(MATNR="77", BWKEY="1001", LFGJA="2023", LFMON="11", LBKUM="3.000",
                                         SALK3="30-")], strings(VALUATION_COLUMNS))
    got = {r["ItemNumber"]: (r["LFGJA"], r["LFMON"], r["LBKUM"], r["SALK3"], r["New"])
           for r in rebuild_balances(bal, lines, headers, "2024-03-13").collect()}
    assert got["42"] == (2024, 2, Decimal(14), Decimal(1400), False)
    assert got["77"] == (2023, 11, Decimal(3), Decimal(-30), False)
    fresh = {r["ItemNumber"]: (r["LFGJA"], r["LFMON"], r["New"])
             for r in rebuild_balances(bal.filter(F.col("MATNR") == "77"), lines, headers, "2024-03-13").collect()}
    assert fresh["42"] == (2024, 1, True)


def test_stock_on_hand(spark):
    from stockroom.sources.tables import Tables

    class Given(Tables):
        def __init__(self, frames):
            self.frames = frames

        def __getattr__(self, name):
            return self.frames[name]

    lines = spark.createDataFrame([
        line(MBLNR="5", MJAHR="2024", ZEILE="0001", BWART="251", MATNR="42", WERKS="1001", SHKZG="S",
             MENGE="5.000", DMBTR="600,000"),
        line(MBLNR="5", MJAHR="2024", ZEILE="0002", BWART="252", MATNR="42", WERKS="1001", SHKZG="H",
             MENGE="3.000", DMBTR="300,000"),
        line(MBLNR="5", MJAHR="2024", ZEILE="0003", BWART="101", MATNR="42", WERKS="1001", SHKZG="S",
             MENGE="50.000", DMBTR="1"),
    ], strings(MOVEMENT_LINE_COLUMNS))
    headers = spark.createDataFrame([header(MBLNR="5", MJAHR="2024", BLDAT="05.03.2024", BUDAT="05.03.2024",
                                            CPUDT="05.03.2024", CPUTM="09:00:00")], strings(MOVEMENT_HEADER_COLUMNS))
    bal = spark.createDataFrame([balance(MATNR="000000000000000042", BWKEY="1001", LFGJA="2024", LFMON="2",
                                         LBKUM="10.000", SALK3="1,000,000")], strings(VALUATION_COLUMNS))
    products = spark.createDataFrame([(110, "42", "ST42", "BLK", "M", "10", 20230101)],
                                     "Company int, ItemNumber string, Specification1 string, DimensionX string, "
                                     "DimensionY string, BusinessArea string, CreateDate int")
    stores = spark.createDataFrame([("1001", "SHOP1", True)], STORE_SCHEMA)
    barcodes = spark.createDataFrame([(110, "42", "8930000000001", 20230101)],
                                     "Company int, ItemNumber string, AliasNumber string, CreateDate int")
    for campaign, gross in (("N", Decimal("200000.00")), ("C", Decimal("220000.00"))):
        prices = spark.createDataFrame([(110, "42", "1001", campaign, 20240101, 20231201, 1, Decimal("220000"))],
                                       PRICE_SCHEMA)
        t = Given({"movement_lines": lines, "movement_headers": headers, "balances": bal, "products": products,
                   "stores": stores, "barcodes": barcodes, "price_list": prices})
        row = stock_on_hand_feed(t, "2024-03-13").collect()
        assert len(row) == 1
        r = row[0]
        assert (r["StoreName"], r["ArticleNo"], r["Barcode"], r["Batch"]) == ("SHOP1", "ST42", "8930000000001", "")
        assert r["OnHandQty"] == Decimal("12.00")
        assert r["UnitLandedCost"] == Decimal("108333")
        assert r["UnitNetPrice"] == Decimal("200000.00")
        assert r["UnitGrossPrice"] == gross
        assert r["Date"] == "2024/03/13"


def _dated(spark, rows):
    return spark.createDataFrame(rows, "k string, d string, v string")
