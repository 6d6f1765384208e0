-- Invoices with goods lines that no billing header references, per store and day.
WITH inv AS (
  SELECT Company, trim(Warehouse) AS Warehouse, CreateDate, InvoiceNumber,
         coalesce(sum(CASE WHEN InvoiceType = 31 THEN LocalAmount END), 0) AS amt
  FROM pos_lines WHERE InvoiceType IN (31, 35)
  GROUP BY 1, 2, 3, 4 HAVING count(CASE WHEN InvoiceType = 31 THEN 1 END) > 0),
billed AS (SELECT DISTINCT trim(XBLNR) AS x FROM billing_headers WHERE XBLNR IS NOT NULL),
flag AS (
  SELECT inv.*, b.x IS NULL AS unbilled FROM inv LEFT JOIN billed b ON b.x = CAST(inv.InvoiceNumber AS VARCHAR))
SELECT Warehouse, CAST(strptime(CAST(CreateDate AS VARCHAR), '%Y%m%d') AS DATE) AS Day, count(*) AS Invoices,
       count(CASE WHEN unbilled THEN 1 END) AS Unbilled,
       CAST(coalesce(sum(CASE WHEN unbilled THEN amt END), 0) AS DECIMAL(28,2)) AS UnbilledAmount
FROM flag GROUP BY 1, 2
