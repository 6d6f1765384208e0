"""Monthly movement totals that follow every reload of the line history.

Totals are kept per item, store and posting day.  Days add up, so a reload subtracts the
lines that it removes and adds those that it brings, without reading the rest of the
history again; the latest posting of a month is its last day with lines left.  The
table is divided by month and a reload writes only the months it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import month_first
from stockroom.operators.maintenance import replace_by_key
from stockroom.operators.movements import distinct_stamped, type_movements
from stockroom.plans.balances import KEY
from stockroom.plans.reloads import MOVEMENT_KEY, staged
from stockroom.sources.tables import empty_like
from stockroom.sources.versions import WHOLE, TableStore, month_part

SUMS = {"Quantity": "decimal(38,0)", "Value": "decimal(38,0)", "Lines": "long"}


def daily_totals(lines: DataFrame, headers: DataFrame, sign: int = 1) -> DataFrame:
    """Net quantity, net value and number of dated lines per item, store and ``Day``, times ``sign``.

    Lines carry their posting date already, so only the columns of ``headers`` matter.
    """
    typed = type_movements(lines, headers.limit(0)).filter(F.col("PostingDate").isNotNull())
    return typed.groupBy(*KEY, F.col("PostingDate").alias("Day")).agg(
        *[(sign * total).cast(kind).alias(name) for (name, kind), total in zip(SUMS.items(), (
            F.sum(F.col("Sign") * F.col("Quantity")), F.sum(F.col("Sign") * F.col("Value")), F.count(F.lit(1))), strict=True)])


def create_totals(store: TableStore, headers: DataFrame) -> None:
    """The table ``movement_days`` for the current line history."""
    totals = daily_totals(store.read("movements"), headers)
    store.publish({"movement_days": store.write("movement_days", totals, F.col("Day"))})


def reload_with_totals(store: TableStore, headers: DataFrame) -> None:
    """Reload the line history from its staging table and carry the change over to the totals.

    Lines take the dates of ``headers`` and replace the history of their item, store and document.
    """
    history, batch = store.read("movements"), store.read(staged("movements"))
    added = store.read_parts(store.write("stamped_movements", distinct_stamped(batch, headers)))
    removed = history.join(added.select(*MOVEMENT_KEY).distinct(), MOVEMENT_KEY, "left_semi")
    change = store.read_parts(store.write("movement_changes", daily_totals(added, headers).unionByName(
        daily_totals(removed, headers, -1)).groupBy(*KEY, "Day").agg(*[F.sum(c).cast(SUMS[c]).alias(c) for c in SUMS])
        .filter(" OR ".join(f"{c} != 0" for c in SUMS))))
    months = {str(row[0]) for row in change.select(month_part(F.col("Day"))).distinct().collect()}
    parts = store.parts("movement_days")
    old = store.read_parts({part: path for part, path in parts.items() if part == WHOLE or part in months})
    new = (old.unionByName(change).groupBy(*KEY, "Day").agg(*[F.sum(c).cast(SUMS[c]).alias(c) for c in SUMS])
           .filter(F.col("Lines") > 0))
    store.publish({
        "movements": store.write("movements", replace_by_key(history, added, MOVEMENT_KEY)),
        "movement_days": {part: path for part, path in parts.items() if part not in months}
        | store.write("movement_days", new, F.col("Day")),
        staged("movements"): store.write(staged("movements"), empty_like(batch))})


def monthly_totals(store: TableStore) -> DataFrame:
    """ItemNumber, Warehouse, Month, Quantity, Value, LastPosting and Lines of the current history."""
    return (store.read("movement_days").groupBy(*KEY, month_first("Day").alias("Month"))
            .agg(F.sum("Quantity").cast("decimal(38,0)").alias("Quantity"), F.sum("Value").cast("decimal(38,0)").alias("Value"),
                 F.max("Day").alias("LastPosting"), F.sum("Lines").alias("Lines")))
