-- The ten best-selling styles per store and week by units.
WITH lpv AS (
  SELECT Company, ItemNumber, Specification1 FROM (
    SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber ORDER BY CreateDate DESC,
        Specification1 ASC NULLS FIRST, DimensionX ASC NULLS FIRST, DimensionY ASC NULLS FIRST) AS rn
    FROM products WHERE trim(BusinessArea) = '10') WHERE rn = 1),
u AS (
  SELECT trim(p.Warehouse) AS Warehouse,
         CAST(date_trunc('week', strptime(CAST(p.CreateDate AS VARCHAR), '%Y%m%d')) AS DATE) AS Week,
         l.Specification1 AS Style, CAST(sum(coalesce(p.InvoiceQuantity, 0)) AS DECIMAL(28,2)) AS Units
  FROM pos_lines p JOIN lpv l USING (Company, ItemNumber)
  WHERE p.InvoiceType = 31 AND p.LocalAmount <> 0 AND l.Specification1 IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT Warehouse, Week, CAST(rk AS INTEGER) AS Rank, Style, Units FROM (
  SELECT *, row_number() OVER (PARTITION BY Warehouse, Week ORDER BY Units DESC, Style ASC) AS rk FROM u)
WHERE rk <= 10
