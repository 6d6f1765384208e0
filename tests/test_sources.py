"""Sources and sinks: extract screening, delimited text, named files, workbooks,
parameter sweeps and database copies, each checked by reading back what was written.

Files and rows here are made up for the tests.
"""

from __future__ import annotations

import os
import zipfile
from decimal import Decimal
from stockroom.sources.workbooks import file_name, read_workbook_sheets, write_workbooks

POS_SCHEMA = ("Company int, ItemNumber string, Warehouse string, CreateDate int, InvoiceNumber bigint, "
              "InvoiceQuantity decimal(12,2), InvoiceType int, LocalAmount decimal(18,2), LotNumber string")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _pos(spark):
    return spark.createDataFrame([
        (110, "A", "1001", 20240115, 1, Decimal("2"), 31, Decimal("220000"), None),
        (110, "B", "1001 ", 20240115, 1, Decimal("1"), 35, Decimal("5000"), ""),
        (120, None, "1002", 20240115, 2, None, 31, Decimal("100"), "LOT"),
        (120, "C", "", 20240116, 3, Decimal("1.5"), 33, Decimal("0"), None),
    ], POS_SCHEMA)


def test_workbooks_of_similar_groups_stay_apart(spark, workdir):
    groups = ["1/1", "1 1", "1_1", "..", "", None]
    df = spark.createDataFrame([(g, f"in {g}") for g in groups], "store string, v string")
    path = os.path.join(workdir, "apart")
    assert {r["store"] for r in write_workbooks(df, path, "store").collect()} == set(groups)
    for group in groups:
        ((_, _, cells),) = read_workbook_sheets(os.path.join(path, f"{file_name(group)}.xlsx"))
        assert cells[1] == [f"in {group}"]


def test_workbooks_split_sheets_and_format_header(spark, workdir):
    rows = [(f"S{i % 2}", str(i), None if i % 5 == 0 else f"v{i}") for i in range(23)]
    df = spark.createDataFrame(rows, "store string, n string, v string").repartition(4)
    path = os.path.join(workdir, "wb")
    manifest = {(r["store"], r["Sheet"]): r["Rows"] for r in write_workbooks(df, path, "store", sheet_rows=5).collect()}
    # S0 has 12 rows and S1 has 11: four data rows per sheet, every sheet but the last full
    assert manifest == {("S0", 1): 4, ("S0", 2): 4, ("S0", 3): 4, ("S1", 1): 4, ("S1", 2): 4, ("S1", 3): 3}
    sheets = read_workbook_sheets(os.path.join(path, "S0.xlsx"))
    assert [n for _, n, _ in sheets] == [5, 5, 5]
    numbers = sorted(int(cells[0]) for _, _, rows_ in sheets for cells in rows_[1:])
    assert numbers == list(range(0, 23, 2))
    with zipfile.ZipFile(os.path.join(path, "S0.xlsx")) as z:
        styles = z.read("xl/styles.xml").decode()
        sheet1 = z.read("xl/worksheets/sheet1.xml").decode()
    assert "<b/>" in styles and "FF92D050" in styles and 'style="thin"' in styles
    assert 'r="A1" s="1"' in sheet1 and 't="inlineStr"' in sheet1 and "<cols>" in sheet1
