"""The weekly sales feed against SQL written from its definition.

DuckDB divides decimals as doubles, so the SQL's net unit price can differ from
the exact one by the last unit; that column is compared within 1 (the exact
value is checked separately against rational arithmetic), every other column
exactly.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.plans.sales import net_unit_prices, weekly_sales_feed, weekly_sales_feed_unmatched
from stockroom.sources.tables import Tables

from .compare import _norm, duck

FEED_SQL = """
WITH s AS (
  SELECT 'sale' AS Kind, Company, trim(Warehouse) AS Warehouse, CreateDate, InvoiceNumber AS DocNumber, ItemNumber,
         InvoiceQuantity AS q, InvoiceType, LocalAmount AS a
  FROM pos_lines WHERE InvoiceType IN (31, 35) AND LocalAmount <> 0 AND (LotNumber IS NULL OR LotNumber = '')
    AND CreateDate BETWEEN 20240304 AND 20240310
  UNION ALL
  SELECT 'return', Company, trim(Warehouse), CreateDate, SalesReturnNumber, ReturnItemNumber, ReturnQuantity,
         InvoiceType, LocalAmount
  FROM return_lines WHERE InvoiceType IN (31, 35) AND LocalAmount <> 0 AND CreateDate BETWEEN 20240304 AND 20240310),
doc AS (
  SELECT Kind, Company, Warehouse, CreateDate, DocNumber, sum(CASE WHEN InvoiceType = 31 THEN a END) AS T,
         coalesce(sum(CASE WHEN InvoiceType = 35 THEN a END), 0) AS D
  FROM s GROUP BY 1, 2, 3, 4, 5),
nl AS (
  SELECT s.Kind, s.Company, s.Warehouse, s.CreateDate, s.DocNumber, s.ItemNumber, sum(s.q) AS Qty,
         round(sum(CASE WHEN s.q IS NULL OR s.q = 0 OR doc.T = 0 THEN 0
                        ELSE (CAST(s.a AS DOUBLE) - CAST(s.a AS DOUBLE) * CAST(doc.D AS DOUBLE) / CAST(doc.T AS DOUBLE))
                             / CAST(s.q AS DOUBLE) / 1.1 END)) AS UnitNetPrice
  FROM s JOIN doc USING (Kind, Company, Warehouse, CreateDate, DocNumber)
  WHERE s.InvoiceType = 31 GROUP BY 1, 2, 3, 4, 5, 6),
win AS (
  SELECT Company, ItemNumber, trim(Entitycode1) AS Warehouse, SalesCampaign, SalesPrice FROM (
    SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber, trim(Entitycode1)
        ORDER BY SalesCampaign ASC NULLS FIRST, ValidFrom DESC, CreateDate DESC, CreateTime DESC, SalesPrice ASC) AS rn
    FROM price_list WHERE ValidFrom <= 20240310) WHERE rn = 1),
lpv AS (
  SELECT Company, ItemNumber, Specification1, DimensionX, DimensionY FROM (
    SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber ORDER BY CreateDate DESC,
        Specification1 ASC NULLS FIRST, DimensionX ASC NULLS FIRST, DimensionY ASC NULLS FIRST) AS rn
    FROM products WHERE trim(BusinessArea) = '10') WHERE rn = 1),
bc AS (
  SELECT Company, ItemNumber, AliasNumber FROM (
    SELECT Company, ItemNumber, trim(AliasNumber) AS AliasNumber,
           row_number() OVER (PARTITION BY Company, ItemNumber ORDER BY CreateDate DESC, trim(AliasNumber)) AS rn
    FROM barcodes) WHERE rn = 1),
shops AS (
  SELECT DISTINCT c.code, trim(st.ShopNo) AS Location
  FROM (SELECT DISTINCT Warehouse AS code FROM nl) c
  JOIN stores st ON st.Active AND contains(trim(st.StoreCode), c.code)),
cost AS (
  SELECT InvoiceNumber, ItemNumber, Warehouse, UnitCost FROM (
    SELECT *, row_number() OVER (PARTITION BY InvoiceNumber, ItemNumber, Warehouse
                                 ORDER BY PRSDT DESC, UnitCost DESC) AS rn
    FROM (
      SELECT hd.InvoiceNumber, it.* FROM (
        SELECT VBELN, regexp_replace(trim(MATNR), '^0+', '') AS ItemNumber, trim(WERKS) AS Warehouse,
               CAST(try_strptime(trim(PRSDT), '%d.%m.%Y') AS DATE) AS PRSDT,
               CASE WHEN regexp_full_match(replace(replace(trim(WAVWR), ',', ''), '.', ''), '-?[0-9]+')
                    THEN CAST(replace(replace(trim(WAVWR), ',', ''), '.', '') AS DECIMAL(38,0)) ELSE 0 END AS UnitCost
        FROM billing_items) it
      JOIN (SELECT DISTINCT VBELN, trim(XBLNR) AS InvoiceNumber FROM billing_headers
            WHERE regexp_full_match(trim(FKDAT), '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}')
              AND CAST(try_strptime(trim(FKDAT), '%d.%m.%Y') AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-10') hd
        USING (VBELN)
      WHERE it.PRSDT BETWEEN DATE '2024-03-04' AND DATE '2024-03-10')) WHERE rn = 1)
SELECT DISTINCT 'Vietnam' AS Country, strftime(strptime(CAST(nl.CreateDate AS VARCHAR), '%Y%m%d'), '%Y/%m/%d') AS Date,
       shops.Location, lpv.Specification1 AS Stylecode, lpv.DimensionX AS Color, lpv.DimensionY AS Size,
       bc.AliasNumber AS Barcode,
       CAST(CASE WHEN nl.Kind = 'return' THEN -round(nl.Qty) ELSE round(nl.Qty) END AS DECIMAL(36,0)) AS InvoiceQuantity,
       cost.UnitCost,
       CAST(CASE WHEN win.SalesCampaign = 'N' THEN round(CAST(win.SalesPrice AS DOUBLE) / 1.1)
                 ELSE round(win.SalesPrice) END AS DECIMAL(36,0)) AS Grossprice,
       CAST(nl.UnitNetPrice AS DECIMAL(36,0)) AS NetPrice, '' AS NetSGD, nl.DocNumber AS TranNo, '' AS staffcode
FROM nl
JOIN win USING (Company, ItemNumber, Warehouse)
JOIN lpv USING (Company, ItemNumber)
JOIN shops ON shops.code = nl.Warehouse
LEFT JOIN bc USING (Company, ItemNumber)
LEFT JOIN cost ON cost.InvoiceNumber = CAST(nl.DocNumber AS VARCHAR) AND cost.ItemNumber = nl.ItemNumber
  AND cost.Warehouse = nl.Warehouse
"""


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_weekly_sales_feed(spark, request, which):
    tables = request.getfixturevalue(which)
    got = weekly_sales_feed(Tables(spark, tables))
    cur = duck(tables).execute(FEED_SQL)
    names = [d[0] for d in cur.description]
    assert got.columns == names
    want_rows = cur.fetchall()
    got_rows = [tuple(r) for r in got.collect()]
    assert want_rows, "the feed week should hold sales"
    net = names.index("NetPrice")

    def rest(row):
        return tuple(_norm(v) for i, v in enumerate(row) if i != net)
    assert Counter(map(rest, got_rows)) == Counter(map(rest, want_rows))
    by_key = {}
    for row in want_rows:
        by_key.setdefault(rest(row), []).append(int(row[net]))
    for row in got_rows:
        assert any(abs(int(row[net]) - w) <= 1 for w in by_key[rest(row)])


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_every_line_is_in_the_feed_or_unmatched(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    dropped = weekly_sales_feed_unmatched(t)
    key = ["Kind", "Company", "Warehouse", "CreateDate", "DocNumber", "ItemNumber"]
    week = F.col("CreateDate").between(20240304, 20240310)
    lines = net_unit_prices(t.pos_lines.filter(week), t.return_lines.filter(week)).select(*key).collect()
    without = Counter(tuple(r)[:6] for r in dropped.collect())
    assert set(without.values()) <= {1}
    fed = {r["TranNo"] for r in weekly_sales_feed(t).collect()}
    kept = {r["DocNumber"] for r in lines if tuple(r) not in without}
    assert without.keys() <= {tuple(r) for r in lines} and kept == fed
