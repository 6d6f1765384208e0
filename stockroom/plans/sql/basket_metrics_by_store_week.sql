-- Invoices, mean value and mean units per invoice, per store and week.
WITH inv AS (
  SELECT Company, trim(Warehouse) AS Warehouse, CreateDate, InvoiceNumber,
         coalesce(sum(CASE WHEN InvoiceType = 31 THEN LocalAmount END), 0)
           - coalesce(sum(CASE WHEN InvoiceType = 35 THEN LocalAmount END), 0) AS v,
         coalesce(sum(CASE WHEN InvoiceType = 31 THEN coalesce(InvoiceQuantity, 0) END), 0) AS u
  FROM pos_lines WHERE InvoiceType IN (31, 35)
  GROUP BY 1, 2, 3, 4
  HAVING count(CASE WHEN InvoiceType = 31 THEN 1 END) > 0)
SELECT Warehouse, CAST(date_trunc('week', strptime(CAST(CreateDate AS VARCHAR), '%Y%m%d')) AS DATE) AS Week,
       count(*) AS Invoices, avg(CAST(v AS DOUBLE)) AS AvgValue, avg(CAST(u AS DOUBLE)) AS AvgUnits
FROM inv GROUP BY 1, 2
