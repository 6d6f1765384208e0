-- Each ValidFrom date on which the winning store price or campaign changes.
WITH p AS (SELECT Company, ItemNumber, trim(Entitycode1) AS Store, SalesCampaign, ValidFrom, CreateDate, CreateTime,
                  SalesPrice FROM price_list),
d AS (SELECT DISTINCT Company, ItemNumber, Store, ValidFrom AS d FROM p),
w AS (SELECT d.Company, d.ItemNumber, d.Store, d.d, p.SalesCampaign, p.SalesPrice,
             row_number() OVER (PARTITION BY d.Company, d.ItemNumber, d.Store, d.d ORDER BY p.SalesCampaign ASC NULLS FIRST,
                 p.ValidFrom DESC, p.CreateDate DESC, p.CreateTime DESC, p.SalesPrice ASC) AS rn
      FROM d JOIN p ON p.Company = d.Company AND p.ItemNumber = d.ItemNumber AND p.Store = d.Store AND p.ValidFrom <= d.d),
tl AS (SELECT Company, ItemNumber, Store, d, SalesCampaign, SalesPrice,
              lag(SalesPrice) OVER (PARTITION BY Company, ItemNumber, Store ORDER BY d) AS OldPrice,
              lag(SalesCampaign) OVER (PARTITION BY Company, ItemNumber, Store ORDER BY d) AS OldCampaign,
              row_number() OVER (PARTITION BY Company, ItemNumber, Store ORDER BY d) AS k
       FROM w WHERE rn = 1)
SELECT Company, ItemNumber, Store AS Entitycode1, CAST(strptime(CAST(d AS VARCHAR), '%Y%m%d') AS DATE) AS Day,
       OldPrice, SalesPrice AS NewPrice, OldCampaign, SalesCampaign AS NewCampaign
FROM tl WHERE k = 1 OR SalesPrice IS DISTINCT FROM OldPrice OR SalesCampaign IS DISTINCT FROM OldCampaign
