"""Material-document lines: header choice, typing and netting.

A movement line carries its item (``MATNR``, zero-padded), store (``WERKS``),
movement type (``BWART``), debit/credit flag (``SHKZG``: ``H`` issue, anything
else receipt), value (``DMBTR``) and quantity (``MENGE``) as raw text.  Its
dates come from the document header; when a header was delivered in several
versions the latest entry (``CPUDT`` parsed, then ``CPUTM``, then the greatest
``BUDAT`` text) wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import erp_date, month_first
from stockroom.functions.numbers import amount, item_number, quantity
from stockroom.operators.ranking import first_per_key
from stockroom.operators.sizing import bounded_tasks

DOC = ["MBLNR", "MJAHR"]


def header_order():
    return [erp_date("CPUDT").desc_nulls_last(), F.col("CPUTM").desc_nulls_last(),
            F.col("BUDAT").desc_nulls_last(), F.col("BLDAT").desc_nulls_last()]


def choose_headers(headers: DataFrame) -> DataFrame:
    """One header per document (MBLNR, MJAHR): the latest version."""
    return first_per_key(headers, DOC, header_order())


def stamp_header_dates(lines: DataFrame, headers: DataFrame, tasks: int | None = None) -> DataFrame:
    """Copy the chosen header's BLDAT into VFDAT and BUDAT into HSDAT (as text, NULL
    included) for lines that have a header; other lines keep theirs.  Same columns.

    With ``tasks``, documents are dealt over at least that many tasks.
    """
    h = (choose_headers(headers)
         .select(*DOC, F.col("BLDAT").alias("__bldat"), F.col("BUDAT").alias("__budat"),
                 F.lit(True).alias("__has")))
    if tasks:
        lines, h = lines.repartition(tasks, *DOC), h.repartition(tasks, *DOC)
    cols = [F.when(F.col("__has"), F.col("__bldat")).otherwise(F.col("VFDAT")).alias("VFDAT")
            if c == "VFDAT" else
            F.when(F.col("__has"), F.col("__budat")).otherwise(F.col("HSDAT")).alias("HSDAT")
            if c == "HSDAT" else F.col(c)
            for c in lines.columns]
    return lines.join(h, DOC, "left").select(*cols)


def distinct_stamped(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The distinct lines after :func:`stamp_header_dates`.

    Whole lines are sorted and compared in memory, so the rows of a task are bounded.  Equal
    lines share their document and meet in one task without another shuffle.
    """
    return stamp_header_dates(lines, headers, bounded_tasks(lines)).distinct()


def type_movements(lines: DataFrame, headers: DataFrame, quantity_sign: str = "anywhere",
                   value_sign: str = "anywhere", keep: Sequence[str] = ()) -> DataFrame:
    """Type raw lines once.

    Columns: MBLNR, MJAHR, ZEILE, Movement, ItemNumber, Warehouse, Sign,
    Quantity, Value (decimal(38,0)), DocumentDate, PostingDate, Auto, plus
    ``keep`` raw columns.  Dates come from the chosen header when there is one,
    else from the line's VFDAT/HSDAT; unparsable dates are NULL.
    """
    h = (choose_headers(headers)
         .select(*DOC, F.col("BLDAT").alias("__bldat"), F.col("BUDAT").alias("__budat"),
                 F.lit(True).alias("__has")))
    has = F.coalesce(F.col("__has"), F.lit(False))
    return (lines.join(h, DOC, "left")
            .select("MBLNR", "MJAHR", "ZEILE",
                    F.trim("BWART").alias("Movement"),
                    item_number("MATNR").alias("ItemNumber"),
                    F.trim("WERKS").alias("Warehouse"),
                    F.when(F.col("SHKZG") == "H", F.lit(-1)).otherwise(F.lit(1)).alias("Sign"),
                    quantity("MENGE", quantity_sign).alias("Quantity"),
                    amount("DMBTR", value_sign).alias("Value"),
                    erp_date(F.when(has, F.col("__bldat")).otherwise(F.col("VFDAT"))).alias("DocumentDate"),
                    erp_date(F.when(has, F.col("__budat")).otherwise(F.col("HSDAT"))).alias("PostingDate"),
                    F.coalesce(F.trim("XAUTO") == "X", F.lit(False)).alias("Auto"),
                    *keep))


# Raw columns the typing reads; with the line key they identify a delivered line.
TYPED_FROM = ["MBLNR", "MJAHR", "ZEILE", "BWART", "MATNR", "WERKS", "SHKZG", "MENGE", "DMBTR",
              "VFDAT", "HSDAT", "XAUTO"]


def distinct_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw lines with repeated deliveries counted once, projected to the columns the
    typing needs.

    Lines equal in (MBLNR, MJAHR, ZEILE) are copies of one line, so a distinct over
    the key and the needed columns keeps exactly the rows a whole-row distinct
    keeps, while the shuffle carries a third of the extract's columns.  It is
    combined map-side, so a line delivered many times costs one row per task.
    """
    return lines.select(*dict.fromkeys([*TYPED_FROM, *keep])).distinct()


def distinct_typed(lines: DataFrame, headers: DataFrame, keep: Sequence[str] = (), **kw) -> DataFrame:
    """Typed lines, each delivered line once, with a known posting date."""
    return (type_movements(distinct_lines(lines, keep), headers, keep=keep, **kw)
            .filter(F.col("PostingDate").isNotNull()))


def net_movements(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Signed sums of quantity and value plus the latest posting date per key.

    Columns: keys, Quantity, Value, LastPosting, Lines.  Partial aggregation runs
    before the shuffle, so a hot item costs one row per task and key.
    """
    return (typed.groupBy(*keys)
            .agg(F.sum(F.col("Sign") * F.col("Quantity")).cast("decimal(38,0)").alias("Quantity"),
                 F.sum(F.col("Sign") * F.col("Value")).cast("decimal(38,0)").alias("Value"),
                 F.max("PostingDate").alias("LastPosting"),
                 F.count(F.lit(1)).alias("Lines")))


def monthly_net(typed: DataFrame) -> DataFrame:
    """Net movements per (ItemNumber, Warehouse, Month)."""
    return net_movements(typed.withColumn("Month", month_first("PostingDate")),
                         ["ItemNumber", "Warehouse", "Month"])
