-- Invoices per visitor per shop and day, both matched to shops by code containment.
WITH shops AS (SELECT trim(StoreCode) AS sc, ShopNo FROM stores WHERE Active),
r AS (SELECT trim(ShopNo) AS code, CAST(TrafficDate AS DATE) AS d, InCount FROM footfall WHERE hour(TrafficDate) >= 8),
rm AS (SELECT DISTINCT c.code, s.ShopNo FROM (SELECT DISTINCT code FROM r WHERE code IS NOT NULL) c
       JOIN shops s ON contains(s.sc, c.code)),
vis AS (SELECT rm.ShopNo, r.d AS Day, sum(r.InCount) AS Visitors FROM r JOIN rm USING (code) GROUP BY 1, 2),
inv AS (
  SELECT Company, trim(Warehouse) AS code, CreateDate, InvoiceNumber FROM pos_lines WHERE InvoiceType IN (31, 35)
  GROUP BY 1, 2, 3, 4 HAVING count(CASE WHEN InvoiceType = 31 THEN 1 END) > 0),
im AS (SELECT DISTINCT c.code, s.ShopNo FROM (SELECT DISTINCT code FROM inv WHERE code IS NOT NULL) c
       JOIN shops s ON contains(s.sc, c.code)),
invs AS (
  SELECT im.ShopNo, CAST(strptime(CAST(inv.CreateDate AS VARCHAR), '%Y%m%d') AS DATE) AS Day, count(*) AS Invoices
  FROM inv JOIN im USING (code) GROUP BY 1, 2)
SELECT coalesce(v.ShopNo, i.ShopNo) AS ShopNo, coalesce(v.Day, i.Day) AS Day,
       CAST(coalesce(v.Visitors, 0) AS BIGINT) AS Visitors, CAST(coalesce(i.Invoices, 0) AS BIGINT) AS Invoices,
       CASE WHEN coalesce(v.Visitors, 0) > 0 THEN CAST(coalesce(i.Invoices, 0) AS DOUBLE) / v.Visitors END AS Conversion
FROM vis v FULL OUTER JOIN invs i ON v.ShopNo = i.ShopNo AND v.Day = i.Day
