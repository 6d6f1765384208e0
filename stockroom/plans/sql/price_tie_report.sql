-- Winning price entries tied on campaign, validity and creation stamp with different prices.
WITH c AS (
  SELECT Company, ItemNumber, trim(Entitycode1) AS Entitycode1, SalesPrice,
         rank() OVER (PARTITION BY Company, ItemNumber, trim(Entitycode1)
                      ORDER BY SalesCampaign ASC NULLS FIRST, ValidFrom DESC, CreateDate DESC, CreateTime DESC) AS rk
  FROM price_list WHERE ValidFrom <= 20240310)
SELECT Company, ItemNumber, Entitycode1, count(DISTINCT SalesPrice) AS Prices, min(SalesPrice) AS LowPrice,
       max(SalesPrice) AS HighPrice
FROM c WHERE rk = 1 GROUP BY 1, 2, 3 HAVING count(DISTINCT SalesPrice) >= 2
