-- Price for every priced item at every store code of the price list, with the item's best store price as fallback.
WITH win AS (
  SELECT Company, ItemNumber, trim(Entitycode1) AS Store, SalesCampaign, ValidFrom, CreateDate, CreateTime, SalesPrice
  FROM (SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber, trim(Entitycode1)
               ORDER BY SalesCampaign ASC NULLS FIRST, ValidFrom DESC, CreateDate DESC, CreateTime DESC,
                        SalesPrice ASC) AS rn
        FROM price_list WHERE ValidFrom <= 20240313) WHERE rn = 1),
fb AS (SELECT Company, ItemNumber, SalesCampaign AS fc, SalesPrice AS fp FROM (
         SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber ORDER BY SalesCampaign ASC NULLS FIRST,
             ValidFrom DESC, CreateDate DESC, CreateTime DESC, SalesPrice ASC) AS rn FROM win) WHERE rn = 1),
req AS (SELECT i.Company, i.ItemNumber, s.Store
        FROM (SELECT DISTINCT Company, ItemNumber FROM price_list) i,
             (SELECT DISTINCT trim(Entitycode1) AS Store FROM price_list) s)
SELECT req.Company, req.ItemNumber, req.Store, coalesce(w.SalesCampaign, fb.fc) AS SalesCampaign,
       coalesce(w.SalesPrice, fb.fp) AS SalesPrice, w.SalesPrice IS NOT NULL AS FromStore
FROM req JOIN fb USING (Company, ItemNumber)
LEFT JOIN win w ON w.Company = req.Company AND w.ItemNumber = req.ItemNumber AND w.Store = req.Store
