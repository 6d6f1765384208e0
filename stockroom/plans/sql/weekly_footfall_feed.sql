-- Door counts of the week 2024-03-04..2024-03-10 from 08:00 on, per day and matched shop.
WITH r AS (
  SELECT trim(ShopNo) AS code, CAST(TrafficDate AS DATE) AS d, InCount FROM footfall
  WHERE CAST(TrafficDate AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
    AND hour(TrafficDate) >= 8),
m AS (
  SELECT DISTINCT c.code, s.ShopNo
  FROM (SELECT DISTINCT code FROM r WHERE code IS NOT NULL) c
  JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code))
SELECT 'VietNam' AS Country, strftime(r.d, '%Y-%m-%d') AS Date, m.ShopNo AS LocationCode,
       CAST(sum(r.InCount) AS BIGINT) AS Incoming
FROM r JOIN m USING (code)
GROUP BY r.d, m.ShopNo
