-- Pairs of styles on the same invoice, with their lift.
WITH product AS (SELECT Company, ItemNumber, Specification1 AS style FROM (SELECT *, row_number() OVER (
      PARTITION BY Company, ItemNumber ORDER BY CreateDate DESC, Specification1 NULLS FIRST) AS n
    FROM products WHERE trim(BusinessArea) = '10') WHERE n = 1),
basket AS (SELECT DISTINCT Company, trim(Warehouse) AS store, CreateDate, InvoiceNumber, style
           FROM pos_lines JOIN product USING (Company, ItemNumber)
           WHERE InvoiceType = 31 AND LocalAmount <> 0 AND style IS NOT NULL),
single AS (SELECT style, count(*) AS n FROM basket GROUP BY ALL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT Company, store, CreateDate, InvoiceNumber FROM basket)),
pair AS (SELECT a.style AS StyleA, b.style AS StyleB, count(*) AS Invoices
         FROM basket a JOIN basket b USING (Company, store, CreateDate, InvoiceNumber) WHERE a.style < b.style GROUP BY ALL)
SELECT StyleA, StyleB, Invoices, a.n AS InvoicesA, b.n AS InvoicesB, Invoices * total.n / (a.n * b.n) AS Lift
FROM pair JOIN single a ON a.style = StyleA JOIN single b ON b.style = StyleB, total
