"""Spreadsheet (XLSX) export, written in parallel by executors.

One workbook per group (for example per store), every cell a text cell, a bold
header row on a green fill, thin borders and column widths fitted to the
content.  A sheet holds at most 1,048,576 rows including its header; larger
groups continue on further sheets.

Rows are numbered within their group without a global window: each input
partition counts its rows per group, offsets per group come from those few
counts, and a row's sheet is its offset-adjusted number divided by the sheet
capacity.  Each (group, sheet) is then one bounded task that writes its sheet
XML to the shared output folder; a last, tiny pass per group zips the sheet
parts into the workbook, streaming them from storage.  File names are
deterministic and written through a temporary name, so a retried task
overwrites its own output.
"""

from __future__ import annotations

import os
import re
import sys
import zipfile
from urllib.parse import quote
from xml.sax.saxutils import escape

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

# Sheet writers run on executors; ship this module's helpers with them so the
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_ROW_LIMIT = 1_048_576  # rows per sheet, header included
WIDEST_COLUMN = 255  # characters, by the file format

_INVALID_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")

CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '{sheets}</Types>')
SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" '
              'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
# Styles: 0 plain; 1 header (bold, green fill, thin borders); 2 body (thin borders).
STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FF92D050"/><bgColor indexed="64"/></patternFill></fill>'
    '</fills>'
    '<borders count="2"><border><left/><right/><top/><bottom/><diagonal/></border>'
    '<border><left style="thin"/><right style="thin"/><top style="thin"/><bottom style="thin"/><diagonal/></border>'
    '</borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="49" fontId="1" fillId="2" borderId="1" xfId="0" applyFont="1" applyFill="1" '
    'applyBorder="1" applyNumberFormat="1"/>'
    '<xf numFmtId="49" fontId="0" fillId="0" borderId="1" xfId="0" applyBorder="1" applyNumberFormat="1"/>'
    '</cellXfs></styleSheet>')


def _column_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, text, style: int) -> str:
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return f'<c r="{ref}" s="{style}"/>'
    value = escape(_INVALID_XML.sub("", str(text)))
    return f'<c r="{ref}" s="{style}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def write_sheet_xml(fh, columns: list[str], rows: pd.DataFrame, chunk_rows: int = 10_000) -> None:
    """Write one worksheet to the binary file ``fh``: header row plus text rows.

    Column widths are fitted to the longest text with one vectorised pass, since
    they precede the rows in the file; the rows are then written in chunks, so
    a sheet never exists as one string in memory.
    """
    letters = [_column_letter(i) for i in range(len(columns))]
    widths = []
    for c in columns:
        lengths = rows[c].dropna().astype(str).str.len()
        widths.append(max(len(c), int(lengths.max()) if len(lengths) else 0))
    cols = "".join(f'<col min="{i + 1}" max="{i + 1}" width="{min(w + 2, WIDEST_COLUMN)}" customWidth="1"/>'
                   for i, w in enumerate(widths))
    fh.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
              '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              f'<cols>{cols}</cols><sheetData><row r="1">'
              + "".join(_cell(f"{letters[i]}1", c, 1) for i, c in enumerate(columns))
              + "</row>").encode("utf-8"))
    for start in range(0, len(rows), chunk_rows):
        part = rows[columns].iloc[start:start + chunk_rows]
        values = part.astype(object).where(part.notna(), None).values.tolist()
        text = "".join(
            f'<row r="{r}">' + "".join(_cell(f"{letters[i]}{r}", v, 2) for i, v in enumerate(record)) + "</row>"
            for r, record in enumerate(values, start=start + 2))
        fh.write(text.encode("utf-8"))
    fh.write(b"</sheetData></worksheet>")


def file_name(group: str | None) -> str:
    """A file name that no other group has; special characters are percent-encoded."""
    if not group:
        return "%null" if group is None else "%empty"
    return quote(group, safe="").replace(".", "%2E")


def _atomic_write(path: str, write) -> None:
    """Write through ``write(fh)`` to a temporary name, then move it into place."""
    tmp = f"{path}.tmp-{os.getpid()}"
    with open(tmp, "wb") as fh:
        write(fh)
    os.replace(tmp, path)


def number_rows(df: DataFrame, group_col: str, capacity: int) -> DataFrame:
    """Add ``Sheet`` (1-based) so that each group's rows fill sheets of ``capacity``
    rows in turn, without sorting a whole group in one task."""
    # Partition ids and read order are frozen in a written table, so the counts
    # and the row numbers below see the same assignment even after a retry.
    tagged = materialize(df.withColumn("__pid", F.spark_partition_id())
                         .withColumn("__mid", F.monotonically_increasing_id()), "workbook_rows")
    counts = tagged.groupBy(group_col, "__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.partitionBy(group_col).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = Window.partitionBy(group_col, "__pid").orderBy("__mid")
    return (tagged.withColumn("__r", F.row_number().over(local))
            .join(offsets.select(F.col(group_col).alias("__group_of"), F.col("__pid").alias("__pid_of"), "__off"),
                  F.col(group_col).eqNullSafe(F.col("__group_of")) & (F.col("__pid") == F.col("__pid_of")))
            .withColumn("Sheet", (F.floor((F.col("__off") + F.col("__r") - 1) / capacity) + 1).cast("int"))
            .drop("__pid", "__mid", "__r", "__off", "__group_of", "__pid_of"))


def write_workbooks(df: DataFrame, path: str, group_col: str,
                    sheet_rows: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write one workbook per value of ``group_col`` under ``path``.

    Returns the manifest (group, Sheet, Rows), one row per sheet, as written
    by the executors that wrote the sheets (``<path>/_manifest``).
    """
    columns = [c for c in df.columns if c != group_col]
    capacity = sheet_rows - 1
    parts_dir = os.path.join(path, "_sheets")
    numbered = number_rows(df.select(F.col(group_col).cast("string").alias(group_col),
                                     *[F.col(c).cast("string").alias(c) for c in columns]),
                           group_col, capacity)

    def write_sheet(pdf: pd.DataFrame) -> pd.DataFrame:
        group, sheet = pdf[group_col].iloc[0], int(pdf["Sheet"].iloc[0])
        folder = os.path.join(parts_dir, file_name(group))
        os.makedirs(folder, exist_ok=True)
        _atomic_write(os.path.join(folder, f"sheet{sheet}.xml"),
                      lambda fh: write_sheet_xml(fh, columns, pdf))
        return pd.DataFrame({group_col: [group], "Sheet": [sheet], "Rows": [len(pdf)]})

    manifest = (numbered.groupBy(group_col, "Sheet")
                .applyInPandas(write_sheet, f"`{group_col}` string, Sheet int, Rows long"))

    def assemble(pdf: pd.DataFrame) -> pd.DataFrame:
        group = pdf[group_col].iloc[0]
        sheets = sorted(int(s) for s in pdf["Sheet"])
        folder = os.path.join(parts_dir, file_name(group))
        target = os.path.join(path, f"{file_name(group)}.xlsx")
        tmp = f"{target}.tmp-{os.getpid()}"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("[Content_Types].xml",
                       CONTENT_TYPES.format(sheets="".join(SHEET_TYPE.format(n=n) for n in sheets)))
            z.writestr("_rels/.rels", ROOT_RELS)
            z.writestr("xl/workbook.xml",
                       '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                       '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                       + "".join(f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>' for n in sheets)
                       + "</sheets></workbook>")
            z.writestr("xl/_rels/workbook.xml.rels",
                       '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                       '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                       + "".join('<Relationship Id="rId{n}" Type="http://schemas.openxmlformats.org/'
                                 'officeDocument/2006/relationships/worksheet" '
                                 'Target="worksheets/sheet{n}.xml"/>'.format(n=n) for n in sheets)
                       + f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.org/'
                         'officeDocument/2006/relationships/styles" Target="styles.xml"/>'
                       + "</Relationships>")
            z.writestr("xl/styles.xml", STYLES)
            for n in sheets:
                z.write(os.path.join(folder, f"sheet{n}.xml"), f"xl/worksheets/sheet{n}.xml")
        os.replace(tmp, target)
        return pdf[[group_col, "Sheet", "Rows"]]

    written = manifest.groupBy(group_col).applyInPandas(assemble, f"`{group_col}` string, Sheet int, Rows long")
    # Writing the manifest runs the writers now; the result is read from storage.
    manifest_path = os.path.join(path, "_manifest")
    written.write.mode("overwrite").parquet(manifest_path)
    return df.sparkSession.read.parquet(manifest_path)


def read_workbook_sheets(path: str) -> list[tuple[str, int, list[list[str]]]]:
    """Small reader for checking a written workbook: (sheet name, rows, cell texts)."""
    out = []
    with zipfile.ZipFile(path) as z:
        names = sorted((n for n in z.namelist() if n.startswith("xl/worksheets/sheet")),
                       key=lambda n: int(re.findall(r"\d+", n)[-1]))
        for n in names:
            xml = z.read(n).decode("utf-8")
            rows = re.findall(r"<row [^>]*>(.*?)</row>", xml)
            cells = [re.findall(r"<t[^>]*>(.*?)</t>|<c [^>]*/>", r) for r in rows]
            out.append((n, len(rows), cells))
    return out
