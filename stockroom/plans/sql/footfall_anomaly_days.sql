-- Shop-days more than three robust standard deviations from the shop's median for that weekday.
WITH r AS (SELECT trim(ShopNo) AS code, CAST(TrafficDate AS DATE) AS Day, InCount FROM footfall WHERE hour(TrafficDate) >= 8),
m AS (SELECT DISTINCT c.code, s.ShopNo FROM (SELECT DISTINCT code FROM r WHERE code IS NOT NULL) c
      JOIN stores s ON s.Active AND contains(trim(s.StoreCode), c.code)),
dv AS (SELECT m.ShopNo, r.Day, sum(r.InCount) AS Visitors FROM r JOIN m USING (code) GROUP BY 1, 2),
v AS (SELECT *, isodow(Day) AS wd FROM dv WHERE Visitors IS NOT NULL),
md AS (SELECT ShopNo, wd, median(CAST(Visitors AS DOUBLE)) AS M FROM v GROUP BY 1, 2),
ad AS (SELECT v.*, md.M, abs(v.Visitors - md.M) AS a FROM v JOIN md USING (ShopNo, wd)),
mad AS (SELECT ShopNo, wd, median(a) AS MAD FROM ad GROUP BY 1, 2),
sc AS (SELECT ad.*, mad.MAD, (ad.Visitors - ad.M) / (1.4826 * mad.MAD) AS Score FROM ad JOIN mad USING (ShopNo, wd)
       WHERE mad.MAD > 0)
SELECT ShopNo, Day, CAST(Visitors AS BIGINT) AS Visitors, M AS Expected, Score FROM sc WHERE abs(Score) > 3
