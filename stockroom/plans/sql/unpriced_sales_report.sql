-- Goods lines without a store price valid on their sale date, per store and day.
WITH s AS (
  SELECT Company, ItemNumber, trim(Warehouse) AS Warehouse, CreateDate, LocalAmount FROM pos_lines
  WHERE InvoiceType = 31 AND LocalAmount <> 0 AND ItemNumber IS NOT NULL),
f AS (
  SELECT s.*, NOT EXISTS (
      SELECT 1 FROM price_list p WHERE p.Company = s.Company AND p.ItemNumber = s.ItemNumber
        AND trim(p.Entitycode1) = s.Warehouse AND p.ValidFrom <= s.CreateDate) AS unpriced
  FROM s)
SELECT Warehouse, CAST(strptime(CAST(CreateDate AS VARCHAR), '%Y%m%d') AS DATE) AS Day, count(*) AS Lines,
       count(CASE WHEN unpriced THEN 1 END) AS Unpriced,
       CAST(coalesce(sum(CASE WHEN unpriced THEN LocalAmount END), 0) AS DECIMAL(28,2)) AS UnpricedAmount
FROM f GROUP BY 1, 2
