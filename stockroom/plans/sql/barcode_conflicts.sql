-- Barcodes held by more than one company item.
SELECT trim(AliasNumber) AS AliasNumber, count(DISTINCT (Company, ItemNumber)) AS Items,
       count(DISTINCT Company) AS Companies, max(CreateDate) AS Latest
FROM barcodes GROUP BY 1 HAVING count(DISTINCT (Company, ItemNumber)) >= 2
