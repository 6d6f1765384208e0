-- Winning store price at cutoff 2024-03-10: campaign first (NULL first), then recency.
SELECT Company, ItemNumber, Entitycode1, SalesCampaign, ValidFrom, SalesPrice
FROM (
  SELECT Company, ItemNumber, trim(Entitycode1) AS Entitycode1, SalesCampaign, ValidFrom, SalesPrice,
         row_number() OVER (PARTITION BY Company, ItemNumber, trim(Entitycode1)
                            ORDER BY SalesCampaign ASC NULLS FIRST, ValidFrom DESC, CreateDate DESC,
                                     CreateTime DESC, SalesPrice ASC) AS rn
  FROM price_list WHERE ValidFrom <= 20240310)
WHERE rn = 1
