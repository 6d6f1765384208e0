-- Most recently created trimmed alias number per company and item.
SELECT Company, ItemNumber, AliasNumber, CreateDate
FROM (
  SELECT Company, ItemNumber, trim(AliasNumber) AS AliasNumber, CreateDate,
         row_number() OVER (PARTITION BY Company, ItemNumber
                            ORDER BY CreateDate DESC, trim(AliasNumber) ASC) AS rn
  FROM barcodes)
WHERE rn = 1
