-- Door-counter reading quality per trimmed code.
WITH r AS (SELECT trim(ShopNo) AS code, TrafficDate, InCount FROM footfall),
m AS (
  SELECT DISTINCT c.code FROM (SELECT DISTINCT code FROM r WHERE code IS NOT NULL) c
  JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code)),
d AS (SELECT code, count(*) AS n FROM (SELECT DISTINCT code, TrafficDate, InCount FROM r) GROUP BY code)
SELECT r.code AS ShopNo, count(*) AS Readings,
       CAST(CASE WHEN max(CASE WHEN m.code IS NULL THEN 0 ELSE 1 END) = 1 THEN 0 ELSE 1 END AS INTEGER) AS Unmatched,
       count(CASE WHEN r.InCount IS NULL THEN 1 END) AS NullCounts,
       count(CASE WHEN r.InCount < 0 THEN 1 END) AS Negative,
       count(CASE WHEN hour(r.TrafficDate) < 8 THEN 1 END) AS BeforeOpen,
       count(*) - max(d.n) AS Repeats
FROM r LEFT JOIN m ON m.code = r.code JOIN d ON d.code IS NOT DISTINCT FROM r.code
GROUP BY r.code
