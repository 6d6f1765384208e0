-- Sheets of each store's workbook: 1,048,575 data rows per full sheet.
WITH n AS (SELECT trim(Warehouse) AS Warehouse, count(*) AS n FROM pos_lines GROUP BY 1),
s AS (SELECT Warehouse, n, unnest(range(1, CAST(ceil(n / 1048575.0) AS BIGINT) + 1)) AS Sheet FROM n)
SELECT Warehouse, CAST(Sheet AS INTEGER) AS Sheet, CAST(least(1048575, n - (Sheet - 1) * 1048575) AS BIGINT) AS Rows FROM s
