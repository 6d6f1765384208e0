-- Codes used by sales, returns, prices and door counters, resolved to active shops by containment.
WITH codes AS (
  SELECT DISTINCT code FROM (
    SELECT trim(Warehouse) AS code FROM pos_lines
    UNION ALL SELECT trim(Warehouse) FROM return_lines
    UNION ALL SELECT trim(Entitycode1) FROM price_list
    UNION ALL SELECT trim(ShopNo) FROM footfall)
  WHERE code IS NOT NULL)
SELECT DISTINCT c.code AS Code, trim(s.ShopNo) AS ShopNo
FROM codes c JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code)
