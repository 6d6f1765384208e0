-- Weekly visitors, invoices, conversion, net sales and average basket per shop.
WITH r AS (SELECT trim(ShopNo) AS code, CAST(TrafficDate AS DATE) AS Day, InCount FROM footfall WHERE hour(TrafficDate) >= 8),
m AS (SELECT DISTINCT c.code, s.ShopNo FROM (SELECT DISTINCT code FROM r WHERE code IS NOT NULL) c
      JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code)),
dv AS (SELECT m.ShopNo, r.Day, CAST(sum(r.InCount) AS BIGINT) AS Visitors, CAST(count(*) AS BIGINT) AS Readings
       FROM r JOIN m USING (code) GROUP BY 1, 2), inv AS (
  SELECT Company, trim(Warehouse) AS code, CreateDate, InvoiceNumber,
         coalesce(sum(CASE WHEN InvoiceType = 31 THEN LocalAmount END), 0)
           - coalesce(sum(CASE WHEN InvoiceType = 35 THEN LocalAmount END), 0) AS v
  FROM pos_lines WHERE InvoiceType IN (31, 35)
  GROUP BY 1, 2, 3, 4 HAVING count(CASE WHEN InvoiceType = 31 THEN 1 END) > 0),
im AS (SELECT DISTINCT c.code, s.ShopNo FROM (SELECT DISTINCT code FROM inv WHERE code IS NOT NULL) c
       JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code)),
ish AS (SELECT im.ShopNo, CAST(strptime(CAST(inv.CreateDate AS VARCHAR), '%Y%m%d') AS DATE) AS Day, inv.v
        FROM inv JOIN im USING (code)),
days AS (
  SELECT coalesce(v.ShopNo, i.ShopNo) AS ShopNo, coalesce(v.Day, i.Day) AS Day, coalesce(v.Visitors, 0) AS Visitors,
         coalesce(i.Invoices, 0) AS Invoices
  FROM dv v FULL OUTER JOIN (SELECT ShopNo, Day, count(*) AS Invoices FROM ish GROUP BY 1, 2) i
    ON v.ShopNo = i.ShopNo AND v.Day = i.Day),
wk AS (SELECT ShopNo, CAST(date_trunc('week', Day) AS DATE) AS Week, sum(Visitors) AS Visitors, sum(Invoices) AS Invoices
       FROM days GROUP BY 1, 2),
ns AS (SELECT ShopNo, CAST(date_trunc('week', Day) AS DATE) AS Week, sum(v) AS NetSales FROM ish GROUP BY 1, 2)
SELECT wk.ShopNo, wk.Week, CAST(wk.Visitors AS BIGINT) AS Visitors, CAST(wk.Invoices AS BIGINT) AS Invoices,
       CAST(coalesce(ns.NetSales, 0) AS DECIMAL(38,2)) AS NetSales,
       CASE WHEN wk.Visitors > 0 THEN CAST(wk.Invoices AS DOUBLE) / wk.Visitors END AS Conversion,
       CASE WHEN wk.Invoices <> 0 THEN CAST(coalesce(ns.NetSales, 0) AS DOUBLE) / wk.Invoices END AS AvgBasket
FROM wk LEFT JOIN ns USING (ShopNo, Week)
