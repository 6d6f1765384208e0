"""Stock balances: parsing, month-end roll-forward and rebuilding from a movement batch.

A balance row holds an item's quantity (``LBKUM``) and value (``SALK3``) at a
store (``BWKEY``) as of a period (``LFGJA``/``LFMON``).  Rolling forward adds the
movements posted after the period through the last day of the month before
``as_of``.  Movements are first summed per item, store and month, so the
range condition joins each balance period to at most one row per calendar
month of its key instead of to every movement line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import as_date, date_lit, month_first, prior_month_end
from stockroom.functions.numbers import amount, item_number, quantity
from stockroom.operators.maintenance import upsert
from stockroom.operators.movements import distinct_lines, distinct_typed, type_movements
from stockroom.session import scratch_dir
from stockroom.sources.tables import Tables, write_version

KEY = ["ItemNumber", "Warehouse"]
PERIOD = ["LFGJA", "LFMON"]


def parse_balances(balances: DataFrame, strict: bool = False) -> DataFrame:
    """Typed balance rows: ItemNumber (MATNR without zeros), Warehouse (trimmed BWKEY),
    LFGJA, LFMON (int; '1' and '01' alike), LBKUM, SALK3 (decimal(38,0), minus anywhere)."""
    return balances.select(
        item_number("MATNR").alias("ItemNumber"), F.trim("BWKEY").alias("Warehouse"),
        F.trim("LFGJA").try_cast("int").alias("LFGJA"), F.trim("LFMON").try_cast("int").alias("LFMON"),
        quantity("LBKUM", "anywhere", strict).alias("LBKUM"), amount("SALK3", "anywhere", strict).alias("SALK3"))


def _period_start(year: str = "LFGJA", month: str = "LFMON"):
    """First day after a period; NULL for an impossible period."""
    ok = F.col(month).between(1, 12) & F.col(year).between(1, 9999)
    return F.when(ok, F.add_months(F.make_date(F.col(year), F.col(month), F.lit(1)), 1))


def opening_levels(balances: DataFrame) -> DataFrame:
    """The summed quantity of each item and store (``Opening``) and the first day after its
    latest balance month (``Start``)."""
    return (parse_balances(balances).groupBy(*KEY)
            .agg(F.sum("LBKUM").alias("Opening"), F.max(F.struct(*PERIOD)).alias("__last"))
            .select(*KEY, "Opening", _period_start("__last.LFGJA", "__last.LFMON").alias("Start")))


def monthly_movements(typed: DataFrame, until) -> DataFrame:
    """Signed quantity, value and line count per (ItemNumber, Warehouse, Month) for
    lines posted on or before ``until``."""
    return (typed.filter(F.col("PostingDate") <= date_lit(until))
            .groupBy(*KEY, month_first("PostingDate").alias("Month"))
            .agg(F.sum(F.col("Sign") * F.col("Quantity")).alias("dq"),
                 F.sum(F.col("Sign") * F.col("Value")).alias("dv"),
                 F.count(F.lit(1)).alias("n")))


def roll_forward_runs(parsed: DataFrame, monthly: DataFrame, as_ofs) -> DataFrame:
    """The result of rolling every balance row forward at each date of ``as_ofs`` in
    turn, each run starting from the previous run's rows; column MonthEnd names
    the run.  One output row per input row and run.

    A run adds the movements from the month after the row's current period
    through its month end E and, when there were any, moves the period to E.
    Chained, this means that after run k a row has gained exactly the movements
    of the months after its *original* period through E_k, and its period is the
    first run end on or after the latest such movement month (the original
    period when there were none).  So all runs come out of one join of the
    distinct (key, period) pairs with the monthly sums and one conditional
    aggregate - no iteration, and the plan does not grow with the number of runs.
    """
    ends = sorted(prior_month_end(a) for a in as_ofs)
    periods = parsed.select(*KEY, *PERIOD).distinct().withColumn("__start", _period_start())
    later = (periods.join(monthly.filter(F.col("Month") <= date_lit(ends[-1])), KEY)
             .filter(F.col("Month") >= F.col("__start")))
    aggs = []
    for k, e in enumerate(ends):
        upto = F.col("Month") <= date_lit(e)
        aggs += [F.sum(F.when(upto, F.col("dq"))).alias(f"dq{k}"), F.sum(F.when(upto, F.col("dv"))).alias(f"dv{k}"),
                 F.sum(F.when(upto, F.col("n"))).alias(f"n{k}"), F.max(F.when(upto, F.col("Month"))).alias(f"m{k}")]
    moved = later.groupBy(*KEY, *PERIOD).agg(*aggs)
    runs = []
    for k, e in enumerate(ends):
        period_end = None
        for e2 in ends[:k + 1]:
            cond = F.col(f"m{k}") <= date_lit(e2)
            period_end = F.when(cond, date_lit(e2)) if period_end is None else period_end.when(cond, date_lit(e2))
        runs.append(F.struct(date_lit(e).alias("MonthEnd"), F.col(f"dq{k}").alias("dq"), F.col(f"dv{k}").alias("dv"),
                             F.col(f"n{k}").alias("n"), period_end.alias("pe")))
    per_run = moved.select(*KEY, *PERIOD, F.explode(F.array(*runs)).alias("__r"))
    all_runs = F.explode(F.array(*[date_lit(e) for e in ends])).alias("MonthEnd")
    j = (parsed.select("*", all_runs)
         .join(per_run.select(*KEY, *PERIOD, *[F.col(f"__r.{c}").alias(c) for c in ("MonthEnd", "dq", "dv", "n", "pe")]),
               [*KEY, *PERIOD, "MonthEnd"], "left"))
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    return j.select(
        "MonthEnd", *KEY,
        F.when(has, F.year("pe")).otherwise(F.col("LFGJA")).cast("int").alias("LFGJA"),
        F.when(has, F.month("pe")).otherwise(F.col("LFMON")).cast("int").alias("LFMON"),
        F.when(has, F.col("LBKUM") + F.col("dq")).otherwise(F.col("LBKUM")).cast("decimal(38,0)").alias("LBKUM"),
        F.when(has, F.col("SALK3") + F.col("dv")).otherwise(F.col("SALK3")).cast("decimal(38,0)").alias("SALK3"))


def roll_forward(parsed: DataFrame, monthly: DataFrame, as_of) -> DataFrame:
    """Add each balance row's movements from the month after its period through the
    month end before ``as_of`` and move it to that month; rows without such
    movements keep their values and period.  One output row per input row."""
    return roll_forward_runs(parsed, monthly, [as_of]).drop("MonthEnd")


def roll_forward_balances(balances: DataFrame, lines: DataFrame, headers: DataFrame,
                          as_of="2024-03-13") -> DataFrame:
    """Month-end roll-forward of every balance row (repeats kept) from distinct movement lines."""
    typed = distinct_typed(lines, headers)
    return roll_forward(parse_balances(balances), monthly_movements(typed, prior_month_end(as_of)), as_of)


def monthly_closing_balances(balances: DataFrame, lines: DataFrame, headers: DataFrame,
                             runs=("2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01")
                             ) -> DataFrame:
    """Closing balances at each month end, as if rolled forward one month at a time.

    Every run is computed at once by ``roll_forward_runs``.  UnitCost = value /
    quantity, rounded half away from zero; NULL for a zero quantity.
    """
    typed = distinct_typed(lines, headers)
    last = max(as_date(r) for r in runs)
    out = roll_forward_runs(parse_balances(balances), monthly_movements(typed, prior_month_end(last)), runs)
    cost = F.round(F.try_divide(F.col("SALK3").cast("decimal(24,0)"), F.col("LBKUM").cast("decimal(18,0)")), 0)
    return out.select("MonthEnd", *KEY, *PERIOD, "LBKUM", "SALK3",
                      F.when(F.col("LBKUM") != 0, cost).cast("decimal(38,0)").alias("UnitCost"))


def rebuild_balances(balances: DataFrame, batch: DataFrame, headers: DataFrame,
                     as_of="2024-03-13") -> DataFrame:
    """Overwrite the balances of item-stores touched by a movement batch with the
    batch's net totals before last month's end, and add new balances.

    Batch lines count once (distinct), must have no XAUTO and a posting date
    strictly before the month end.  Touched balances take that month's period;
    new ones the period of their latest posting.  Columns: ItemNumber,
    Warehouse, LFGJA, LFMON, LBKUM, SALK3, New.
    """
    return rebuild_parsed(parse_balances(balances), batch, headers, as_of)


def rebuild_parsed(parsed: DataFrame, batch: DataFrame, headers: DataFrame, as_of) -> DataFrame:
    """:func:`rebuild_balances` for balances that are typed already, such as its own result."""
    end = prior_month_end(as_of)
    typed = (type_movements(distinct_lines(batch), headers, keep=["XAUTO"])
             .filter(F.col("XAUTO").isNull() & (F.col("PostingDate") < date_lit(end))))
    net = (typed.groupBy(*KEY)
           .agg(F.sum(F.col("Sign") * F.col("Quantity")).cast("decimal(38,0)").alias("Q"),
                F.sum(F.col("Sign") * F.col("Value")).cast("decimal(38,0)").alias("V"),
                F.max("PostingDate").alias("L")))
    merged = upsert(parsed, net, KEY,
                    on_match={"LBKUM": F.col("src_Q"), "SALK3": F.col("src_V"),
                              "LFGJA": F.lit(end.year), "LFMON": F.lit(end.month)},
                    on_insert={"LBKUM": F.col("src_Q"), "SALK3": F.col("src_V"),
                               "LFGJA": F.year("src_L"), "LFMON": F.month("src_L")})
    return merged.select(*KEY, F.col("LFGJA").cast("int"), F.col("LFMON").cast("int"),
                         F.col("LBKUM").cast("decimal(38,0)"), F.col("SALK3").cast("decimal(38,0)"),
                         F.col("__inserted").alias("New"))


def balance_period_gaps(balances: DataFrame, lines: DataFrame, headers: DataFrame, as_of="2024-03-13") -> DataFrame:
    """Balance rows whose period lags the month closed before ``as_of``.

    ``MonthsBehind`` counts calendar months, ``PendingLines`` the distinct movement
    lines that the next roll-forward adds; 0 means that nothing has moved since.
    """
    end = prior_month_end(as_of)
    behind = F.lit(end.year * 12 + end.month) - (F.col("LFGJA") * 12 + F.col("LFMON"))
    late = (parse_balances(balances).select(*KEY, *PERIOD, behind.alias("MonthsBehind"))
            .filter(F.col("LFMON").between(1, 12) & (F.col("MonthsBehind") >= 1)))
    monthly = monthly_movements(distinct_typed(lines, headers), end)
    pending = (late.select(*KEY, *PERIOD).distinct().join(monthly, KEY).filter(F.col("Month") >= _period_start())
               .groupBy(*KEY, *PERIOD).agg(F.sum("n").alias("PendingLines")))
    return (late.join(pending, [*KEY, *PERIOD], "left")
            .select(*KEY, *PERIOD, "MonthsBehind", F.coalesce("PendingLines", F.lit(0)).cast("long").alias("PendingLines")))


def publish(df: DataFrame, spark: SparkSession, name: str, out: str | None) -> DataFrame:
    """Write ``df`` as a new table version and return that version, read back."""
    path = write_version(df, out or scratch_dir(spark, name))
    return spark.read.parquet(path)


# ---- jobs over a folder of tables ---------------------------------------

def run_roll_forward_balances(spark: SparkSession, tables: str, as_of="2024-03-13",
                              out: str | None = None) -> DataFrame:
    """Roll the balances forward and write them as a new table version."""
    t = Tables(spark, tables)
    rolled = roll_forward_balances(t.balances, t.movement_lines, t.movement_headers, as_of)
    return publish(rolled, spark, "rolled_balances", out)


def run_monthly_closing_balances(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return monthly_closing_balances(t.balances, t.movement_lines, t.movement_headers)


def run_balance_period_gaps(spark: SparkSession, tables: str, as_of="2024-03-13") -> DataFrame:
    t = Tables(spark, tables)
    return balance_period_gaps(t.balances, t.movement_lines, t.movement_headers, as_of)
