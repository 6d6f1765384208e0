-- Newest area-10 product version per company and item.
SELECT Company, ItemNumber, Specification1, DimensionX, DimensionY, CreateDate
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY Company, ItemNumber
      ORDER BY CreateDate DESC, Specification1 ASC NULLS FIRST, DimensionX ASC NULLS FIRST,
               DimensionY ASC NULLS FIRST) AS rn
  FROM products WHERE trim(BusinessArea) = '10')
WHERE rn = 1
