"""Laws of the approximate, sampling, forecasting and clustering jobs, checked
against brute-force computations over the small tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockroom.plans.approx import (
    approx_distinct_items_by_store_week, approx_invoice_value_quantiles, approx_top_items_by_week,
    audit_sample_movements,
)
from stockroom.plans.footfall import daily_visitors
from stockroom.plans.forecasting import (
    daily_footfall_forecast, hourly_profiles, store_clusters_by_footfall_profile, weekly_demand_forecast,
)
from stockroom.plans.sales import invoices, abc_item_classification, net_unit_prices
from stockroom.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, tables_small):
    return Tables(spark, tables_small)


def _goods(t):
    return (t.pos_lines.filter((F.col("InvoiceType") == 31) & (F.col("LocalAmount") != 0))
            .withColumn("Warehouse", F.trim("Warehouse")).toPandas())


def _monday(n: int) -> dt.date:
    d = dt.date(n // 10000, n // 100 % 100, n % 100)
    return d - dt.timedelta(days=d.weekday())


def test_distinct_items_within_five_percent(t):
    exact = defaultdict(set)
    for r in _goods(t).itertuples():
        if r.ItemNumber is not None:
            exact[(r.Warehouse, _monday(r.CreateDate))].add(r.ItemNumber)
    got = {(r["Warehouse"], r["Week"]): r["DistinctItems"]
           for r in approx_distinct_items_by_store_week(t.pos_lines).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_invoice_quantiles_are_values_near_the_exact_rank(t):
    values = defaultdict(list)
    for r in invoices(t.pos_lines).collect():
        d = dt.date(r["CreateDate"] // 10000, r["CreateDate"] // 100 % 100, 1)
        values[(r["Warehouse"], d)].append(float(r["Value"]))
    for r in approx_invoice_value_quantiles(t.pos_lines).collect():
        vs = sorted(values[(r["Warehouse"], r["Month"])])
        n = len(vs)
        assert r["Invoices"] == n
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters(t):
    units = defaultdict(float)
    totals = defaultdict(float)
    for r in _goods(t).itertuples():
        w = _monday(r.CreateDate)
        q = 0.0 if r.InvoiceQuantity is None else float(r.InvoiceQuantity)
        units[(w, r.ItemNumber)] += q
        totals[w] += q
    got = {(r["Week"], r["ItemNumber"]): r["Units"] for r in approx_top_items_by_week(t.pos_lines).collect()}
    for (w, item), u in units.items():
        if u >= 0.01 * totals[w]:
            assert (w, item) in got
        if u < 0.009 * totals[w]:
            assert (w, item) not in got
    assert all(abs(got[k] - units[k]) <= 0.001 * totals[k[0]] for k in got)


def test_audit_sample_sizes_and_determinism(t):
    pop = {(r["MBLNR"], r["MJAHR"], r["ZEILE"], r["W"]) for r in
           t.movement_lines.select("MBLNR", "MJAHR", "ZEILE", F.trim("WERKS").alias("W")).distinct().collect()}
    per = defaultdict(int)
    for k in pop:
        per[k[3]] += 1
    first = [tuple(r) for r in audit_sample_movements(t.movement_lines, seed=7).collect()]
    again = [tuple(r) for r in audit_sample_movements(t.movement_lines, seed=7).collect()]
    other = [tuple(r) for r in audit_sample_movements(t.movement_lines, seed=8).collect()]
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    assert len(set(first)) == len(first) and set(first) <= pop
    drawn = defaultdict(int)
    for k in first:
        drawn[k[3]] += 1
    for w, n in per.items():
        assert drawn[w] == max(1, int(math.floor(0.01 * n + 0.5)))


def test_abc_shares_match_a_sorted_running_total(t):
    got = abc_item_classification(t.pos_lines, t.return_lines).toPandas()
    lines = net_unit_prices(t.pos_lines, t.return_lines).filter(F.col("Kind") == "sale").toPandas()
    lines["rev"] = lines["Qty"] * lines["UnitNetPrice"]
    rev = lines.groupby(["Company", "ItemNumber"], dropna=False)["rev"].sum().reset_index()
    rev = rev[rev["rev"] > 0].sort_values(["rev", "Company", "ItemNumber"], ascending=[False, True, True])
    total = rev["rev"].sum()
    rev["share"] = rev["rev"].cumsum() / total
    want = {(r.Company, None if r.ItemNumber != r.ItemNumber else r.ItemNumber): float(r.share)
            for r in rev.itertuples()}
    have = {(r.Company, r.ItemNumber): r.Share for r in got.itertuples()}
    assert set(want) == set(have)
    assert all(abs(want[k] - have[k]) < 1e-9 for k in want)


def _sum_abs(pairs):
    return sum(abs(a - b) for a, b in pairs)


def test_weekly_forecast_beats_recent_mean(t):
    goods = _goods(t)
    goods["u"] = goods["InvoiceQuantity"].fillna(0).astype(float)
    goods["w"] = goods["CreateDate"].map(_monday)
    weekly = goods.groupby(["ItemNumber", "Warehouse", "w"])["u"].sum().to_dict()
    as_of = dt.date(2024, 3, 4)
    fc = weekly_demand_forecast(t.pos_lines, as_of).collect()
    assert all(r["Forecast"] >= 0 for r in fc)
    pairs_fc, pairs_base = [], []
    for r in fc:
        k = (r["ItemNumber"], r["Warehouse"])
        actual = weekly.get(k + (as_of,), 0.0)
        base = sum(weekly.get(k + (as_of - dt.timedelta(days=7 * i),), 0.0) for i in (1, 2, 3, 4)) / 4
        pairs_fc.append((r["Forecast"], actual))
        pairs_base.append((base, actual))
    assert _sum_abs(pairs_fc) <= _sum_abs(pairs_base)


def test_daily_footfall_forecast_beats_weekday_mean(t):
    as_of = dt.date(2024, 3, 11)
    daily = {(r["ShopNo"], r["Day"]): (r["Visitors"] or 0) for r in daily_visitors(t.footfall, t.stores).collect()}
    fc = daily_footfall_forecast(t.footfall, t.stores, as_of).collect()
    assert fc and all(r["Forecast"] >= 0 for r in fc)
    assert {r["Day"] for r in fc} == {as_of + dt.timedelta(days=j) for j in range(7)}
    pairs_fc, pairs_base = [], []
    for r in fc:
        actual = daily.get((r["ShopNo"], r["Day"]), 0)
        base = sum(daily.get((r["ShopNo"], r["Day"] - dt.timedelta(days=7 * k)), 0) for k in (1, 2, 3, 4)) / 4
        pairs_fc.append((r["Forecast"], actual))
        pairs_base.append((base, actual))
    assert _sum_abs(pairs_fc) <= _sum_abs(pairs_base)


def test_clusters_are_a_fixed_point(t):
    clusters = {r["ShopNo"]: r["Cluster"] for r in store_clusters_by_footfall_profile(t.footfall, t.stores).collect()}
    profiles = {r["ShopNo"]: r["p"] for r in hourly_profiles(t.footfall, t.stores).collect()}
    assert set(clusters) == set(profiles)
    assert set(clusters.values()) == {0, 1, 2, 3}
    means = {}
    for c in range(4):
        members = [profiles[s] for s, k in clusters.items() if k == c]
        means[c] = [sum(v[h] for v in members) / len(members) for h in range(24)]

    def dist(p, m):
        return sum((a - b) ** 2 for a, b in zip(p, m))
    for s, c in clusters.items():
        own = dist(profiles[s], means[c])
        assert all(own <= dist(profiles[s], means[o]) + 1e-12 for o in range(4))


def test_price_elasticity_recovers_a_known_slope(spark):
    """Made-up sales where weekly units follow price ** -1.5 exactly for every item-store."""
    from decimal import Decimal

    from stockroom.plans.forecasting import price_elasticity_by_style
    prices, pos, products = [], [], []
    mondays = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * w) for w in range(8)]
    for item in ("A1", "A2"):
        products.append((110, item, "STYLE-A", "BLK", "M", "10", 20230101))
        for store in ("1001", "1002"):
            for w, monday in enumerate(mondays):
                price = 100_000 if w < 4 else 150_000
                day = monday.year * 10000 + monday.month * 100 + monday.day
                if w in (0, 4):
                    prices.append((110, item, store, "C", day, day, 1, Decimal(price)))
                units = round(1e9 * price ** -1.5, 2)
                pos.append((110, item, store, day + 1, w, Decimal(str(units)), 31, Decimal(price), None))
    p = spark.createDataFrame(prices, "Company int, ItemNumber string, Entitycode1 string, SalesCampaign string, "
                                      "ValidFrom int, CreateDate int, CreateTime int, SalesPrice decimal(18,2)")
    s = spark.createDataFrame(pos, "Company int, ItemNumber string, Warehouse string, CreateDate int, "
                                   "InvoiceNumber bigint, InvoiceQuantity decimal(12,2), InvoiceType int, "
                                   "LocalAmount decimal(18,2), LotNumber string")
    pr = spark.createDataFrame(products, "Company int, ItemNumber string, Specification1 string, "
                                         "DimensionX string, DimensionY string, BusinessArea string, CreateDate int")
    row = price_elasticity_by_style(s, p, pr).collect()[0]
    assert row["Style"] == "STYLE-A" and row["Observations"] == 32
    assert abs(row["Elasticity"] - (-1.5)) < 1e-3


def test_running_share_splits_long_ties(spark):
    """Made-up values: most rows share one value; shares follow the sorted order exactly."""
    from stockroom.operators.sequences import running_share
    rows = [(f"i{k:03d}", 5.0) for k in range(60)] + [("top", 50.0), ("low", 1.0)]
    df = spark.createDataFrame(rows, "item string, v double")
    got = {r["item"]: r["Running"] for r in running_share(df, "v", [F.col("item").asc()], partitions=4).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc = 0.0
    for item, v in ordered:
        acc += v
        assert abs(got[item] - acc) < 1e-9
