-- Discount share of goods value per store and week, with discounted invoices.
WITH l AS (
  SELECT Company, trim(Warehouse) AS Warehouse, CreateDate, InvoiceNumber, InvoiceType, LocalAmount,
         CAST(date_trunc('week', strptime(CAST(CreateDate AS VARCHAR), '%Y%m%d')) AS DATE) AS Week
  FROM pos_lines WHERE InvoiceType IN (31, 35) AND LocalAmount <> 0),
inv AS (
  SELECT Company, Warehouse, CreateDate, InvoiceNumber, Week,
         max(CASE WHEN InvoiceType = 31 THEN 1 ELSE 0 END) AS hg,
         max(CASE WHEN InvoiceType = 35 THEN 1 ELSE 0 END) AS hd
  FROM l GROUP BY 1, 2, 3, 4, 5),
agg AS (
  SELECT Warehouse, Week,
         CAST(coalesce(sum(CASE WHEN InvoiceType = 31 THEN LocalAmount END), 0) AS DECIMAL(28,2)) AS Goods,
         CAST(coalesce(sum(CASE WHEN InvoiceType = 35 THEN LocalAmount END), 0) AS DECIMAL(28,2)) AS Discount
  FROM l GROUP BY 1, 2),
cnt AS (
  SELECT Warehouse, Week, count(CASE WHEN hg = 1 AND hd = 1 THEN 1 END) AS DiscountedInvoices,
         count(CASE WHEN hg = 1 THEN 1 END) AS Invoices
  FROM inv GROUP BY 1, 2)
SELECT a.Warehouse, a.Week, a.Goods, a.Discount,
       CASE WHEN a.Goods <> 0 THEN CAST(a.Discount AS DOUBLE) / CAST(a.Goods AS DOUBLE) END AS Depth,
       c.DiscountedInvoices, c.Invoices
FROM agg a JOIN cnt c USING (Warehouse, Week)
WHERE c.Invoices > 0
