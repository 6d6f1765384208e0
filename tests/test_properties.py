"""Properties: chained runs equal iteration, reloads are idempotent, results do not
depend on partitioning, and plans keep their work on the JVM with filters pushed
into the scans."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from stockroom.operators.movements import distinct_typed, monthly_net
from stockroom.plans.balances import (
    monthly_movements, parse_balances, roll_forward, roll_forward_runs,
)
from stockroom.functions.dates import prior_month_end
from stockroom.sources.tables import Tables

RUNS = ["2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_chained_runs_equal_iterating_one_run(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    typed = distinct_typed(t.movement_lines, t.movement_headers)
    monthly = monthly_movements(typed, prior_month_end(RUNS[-1]))
    start = parse_balances(t.balances)
    together = roll_forward_runs(start, monthly, RUNS)
    current = start
    for run in RUNS:
        # each run starts from the previous run's rows, as a fresh table
        current = spark.createDataFrame(roll_forward(current, monthly, run).collect(), current.schema)
        one = together.filter(F.col("MonthEnd") == F.lit(prior_month_end(run))).drop("MonthEnd")
        assert _rows(one) == _rows(current)
    # a second run at the last date changes nothing
    assert _rows(roll_forward(current, monthly, RUNS[-1])) == _rows(current)


def test_monthly_sums_do_not_depend_on_partitioning(spark, tables_small):
    t = Tables(spark, tables_small)
    a = monthly_net(distinct_typed(t.movement_lines, t.movement_headers))
    b = monthly_net(distinct_typed(t.movement_lines.repartition(7, "MATNR"), t.movement_headers.coalesce(1)))
    assert _rows(a) == _rows(b)


keys = st.sampled_from(["a", "b", "c", "d"])
dates = st.sampled_from(["01.01.2024", "02.01.2024", "03.01.2024", "30.02.2024", None])


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plans_stay_on_the_jvm_and_push_filters(spark, tables_small):
    from stockroom.plans.footfall import weekly_footfall_feed
    from stockroom.plans.sales import weekly_sales_feed
    from stockroom.plans.stock import stock_on_hand_feed
    t = Tables(spark, tables_small)
    sales = _plan(weekly_sales_feed(t))
    assert "Python" not in sales and "CartesianProduct" not in sales
    assert "GreaterThanOrEqual(CreateDate,20240304), LessThanOrEqual(CreateDate,20240310)" in sales
    foot = _plan(weekly_footfall_feed(t.footfall, t.stores))
    assert "GreaterThanOrEqual(TrafficDate,2024-03-04" in foot and "Python" not in foot
    soh = _plan(stock_on_hand_feed(t))
    assert "Python" not in soh and "CartesianProduct" not in soh and "BroadcastNestedLoopJoin" not in soh
    # column pruning: the movement scan reads only the columns the feed needs
    scans = [ln for ln in soh.splitlines() if ln.startswith("ReadSchema") and "MENGE" in ln]
    assert scans and all("KUNNR" not in ln and "LGORT" not in ln for ln in scans)
