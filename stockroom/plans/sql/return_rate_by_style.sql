-- Units returned against units sold per style over the whole period.
WITH lpv AS (
  SELECT Company, ItemNumber, Specification1, DimensionX, DimensionY FROM (
    SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber ORDER BY CreateDate DESC,
        Specification1 ASC NULLS FIRST, DimensionX ASC NULLS FIRST, DimensionY ASC NULLS FIRST) AS rn
    FROM products WHERE trim(BusinessArea) = '10') WHERE rn = 1),
u AS (SELECT Company, ItemNumber, coalesce(InvoiceQuantity, 0) AS s, 0 AS r FROM pos_lines
      WHERE InvoiceType = 31 AND LocalAmount <> 0
      UNION ALL
      SELECT Company, ReturnItemNumber, 0, coalesce(ReturnQuantity, 0) FROM return_lines
      WHERE InvoiceType = 31 AND LocalAmount <> 0)
SELECT l.Specification1 AS Style, CAST(sum(u.s) AS DECIMAL(28,2)) AS Sold, CAST(sum(u.r) AS DECIMAL(28,2)) AS Returned,
       CASE WHEN sum(u.s) <> 0 THEN CAST(sum(u.r) AS DOUBLE) / CAST(sum(u.s) AS DOUBLE) END AS ReturnRate
FROM u JOIN lpv l USING (Company, ItemNumber)
WHERE l.Specification1 IS NOT NULL
GROUP BY 1 HAVING sum(u.s) <> 0 OR sum(u.r) <> 0
