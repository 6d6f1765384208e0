"""Data-quality reports over the raw extracts: copies, orphans, corrections,
late postings, number and date text, and item padding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.dates import ERP_BLANK_DATE, erp_date, month_first, week_start
from stockroom.functions.numbers import NUMBER_TEXT, item_number
from stockroom.operators.movements import DOC, choose_headers
from stockroom.sources.tables import Tables


def duplicate_movement_lines(lines: DataFrame) -> DataFrame:
    """Lines (MBLNR, MJAHR, ZEILE) delivered more than once; Identical when every copy
    is equal in all columns.  Rows are first collapsed to distinct versions
    (map-side), so a line with many copies costs one row per version."""
    versions = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (versions.groupBy("MBLNR", "MJAHR", "ZEILE")
            .agg(F.sum("__n").alias("Copies"), F.count(F.lit(1)).alias("__v"))
            .filter(F.col("Copies") > 1)
            .select("MBLNR", "MJAHR", "ZEILE", F.col("Copies").cast("bigint"),
                    (F.col("__v") == 1).alias("Identical")))


def orphan_movement_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Documents whose lines have no header row: line count and distinct stores."""
    orphans = lines.join(headers.select(*DOC).distinct(), DOC, "left_anti")
    return (orphans.groupBy(*DOC)
            .agg(F.count(F.lit(1)).alias("Lines"), F.countDistinct(F.trim("WERKS")).alias("Warehouses")))


def header_corrections_report(headers: DataFrame) -> DataFrame:
    """Documents delivered in conflicting header versions, with the posting date chosen."""
    versions = (headers.distinct().groupBy(*DOC)
                .agg(F.count(F.lit(1)).alias("Versions"), F.countDistinct("BUDAT").alias("PostingDates"))
                .filter(F.col("Versions") >= 2))
    chosen = choose_headers(headers).select(*DOC, F.col("BUDAT").alias("ChosenBUDAT"))
    return versions.join(chosen, DOC)


def late_posting_report(headers: DataFrame, lag: int = 3) -> DataFrame:
    """Documents entered at least ``lag`` days after posting, per entry week."""
    docs = (headers.select("MBLNR", "MJAHR", "BUDAT", "CPUDT").distinct()
            .select(erp_date("BUDAT").alias("b"), erp_date("CPUDT").alias("c"))
            .filter(F.col("b").isNotNull() & F.col("c").isNotNull())
            .withColumn("Lag", F.datediff("c", "b")))
    late = docs.filter(F.col("Lag") >= lag)
    return (late.groupBy(week_start("c").alias("EntryWeek"))
            .agg(F.count(F.lit(1)).alias("Documents"), F.max("Lag").cast("int").alias("MaxLag"),
                 F.count(F.when(month_first("b") < month_first("c"), 1)).alias("ClosedMonth")))


def _profile_source(df: DataFrame, table: str, columns) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.select(F.lit(table).alias("TableName"),
                     F.expr(f"stack({len(columns)}, {pairs}) as (ColumnName, v)"))


NUMBER_COLUMNS = {"movement_lines": ("DMBTR", "MENGE"), "balances": ("LBKUM", "SALK3"),
                  "billing_items": ("WAVWR",)}
DATE_COLUMNS = {"movement_lines": ("VFDAT", "HSDAT"), "movement_headers": ("BLDAT", "BUDAT", "CPUDT"),
                "billing_headers": ("FKDAT",), "billing_items": ("PRSDT",)}


def number_text_quality(sources: dict[str, DataFrame]) -> DataFrame:
    """Empty, unparsable, decimal and trailing-minus counts per ERP number column.

    ``sources`` maps a table name to its DataFrame; each table is scanned once
    and its profiled columns are stacked into (ColumnName, value) rows.
    """
    parts = [_profile_source(sources[t], t, cols) for t, cols in NUMBER_COLUMNS.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    v = F.trim("v")
    blank = F.col("v").isNull() | (v == "")
    ok = ~blank & v.rlike(NUMBER_TEXT)
    return (values.groupBy("TableName", "ColumnName")
            .agg(F.count(F.lit(1)).alias("Rows"), F.count(F.when(blank, 1)).alias("Nulls"),
                 F.count(F.when(~blank & ~ok, 1)).alias("Unparsable"),
                 F.count(F.when(ok & v.rlike(r"\.[0-9]*[1-9]"), 1)).alias("Decimals"),
                 F.count(F.when(ok & v.endswith("-"), 1)).alias("TrailingMinus")))


def erp_date_quality(sources: dict[str, DataFrame]) -> DataFrame:
    """Blank, sentinel, impossible and valid counts, and the valid range, per ERP date column."""
    parts = [_profile_source(sources[t], t, cols) for t, cols in DATE_COLUMNS.items()]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    blank = F.col("v").isNull() | (F.trim("v") == "")
    sentinel = F.col("v") == ERP_BLANK_DATE
    parsed = erp_date("v")
    valid = ~blank & ~sentinel & parsed.isNotNull()
    return (values.groupBy("TableName", "ColumnName")
            .agg(F.count(F.when(blank, 1)).alias("Blank"),
                 F.count(F.when(~blank & sentinel, 1)).alias("Sentinel"),
                 F.count(F.when(~blank & ~sentinel & parsed.isNull(), 1)).alias("Invalid"),
                 F.count(F.when(valid, 1)).alias("Valid"),
                 F.min(F.when(valid, parsed)).alias("MinDate"), F.max(F.when(valid, parsed)).alias("MaxDate")))


def item_padding_conflicts(lines: DataFrame, balances: DataFrame, billing_items: DataFrame) -> DataFrame:
    """Items spelled with different zero padding across the ERP extracts."""
    texts = None
    for df in (lines, balances, billing_items):
        part = (df.select(F.trim("MATNR").alias("t")).filter(F.col("t").isNotNull())
                .groupBy("t").agg(F.count(F.lit(1)).alias("n")))
        texts = part if texts is None else texts.unionByName(part)
    spellings = texts.groupBy("t").agg(F.sum("n").alias("n"))
    return (spellings.groupBy(item_number("t").alias("ItemNumber"))
            .agg(F.count(F.lit(1)).alias("Spellings"), F.sum("n").cast("bigint").alias("Rows"))
            .filter(F.col("Spellings") >= 2))


# ---- jobs over a folder of tables ---------------------------------------

def run_duplicate_movement_lines(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_movement_lines(Tables(spark, tables).movement_lines)


def run_orphan_movement_lines(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return orphan_movement_lines(t.movement_lines, t.movement_headers)


def run_header_corrections_report(spark: SparkSession, tables: str) -> DataFrame:
    return header_corrections_report(Tables(spark, tables).movement_headers)


def run_late_posting_report(spark: SparkSession, tables: str, lag: int = 3) -> DataFrame:
    return late_posting_report(Tables(spark, tables).movement_headers, lag)


def run_number_text_quality(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return number_text_quality({n: getattr(t, n) for n in NUMBER_COLUMNS})


def run_erp_date_quality(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return erp_date_quality({n: getattr(t, n) for n in DATE_COLUMNS})


def run_item_padding_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return item_padding_conflicts(t.movement_lines, t.balances, t.billing_items)
