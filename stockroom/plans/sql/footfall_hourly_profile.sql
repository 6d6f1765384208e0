-- Average visitors per shop, weekday and hour over the whole period.
WITH r AS (SELECT trim(ShopNo) AS code, TrafficDate, InCount FROM footfall),
m AS (
  SELECT DISTINCT c.code, s.ShopNo FROM (SELECT DISTINCT code FROM r WHERE code IS NOT NULL) c
  JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code)),
span AS (SELECT min(CAST(TrafficDate AS DATE)) AS lo, max(CAST(TrafficDate AS DATE)) AS hi FROM footfall),
days AS (
  SELECT isodow(CAST(d AS DATE)) AS wd, count(*) AS n
  FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d) GROUP BY 1),
v AS (
  SELECT m.ShopNo, isodow(r.TrafficDate) AS wd, hour(r.TrafficDate) AS h, sum(r.InCount) AS visitors
  FROM r JOIN m USING (code) WHERE r.InCount IS NOT NULL GROUP BY 1, 2, 3)
SELECT v.ShopNo, CAST(v.wd AS INTEGER) AS Weekday, CAST(v.h AS INTEGER) AS Hour, CAST(v.visitors AS BIGINT) AS Visitors,
       CAST(days.n AS BIGINT) AS Days, CAST(v.visitors AS DOUBLE) / days.n AS AvgVisitors
FROM v JOIN days USING (wd)
