-- Blank, sentinel, impossible and valid counts and the valid range per ERP date column.
WITH v AS (
  SELECT 'movement_lines' AS TableName, 'VFDAT' AS ColumnName, VFDAT AS x FROM movement_lines
  UNION ALL SELECT 'movement_lines', 'HSDAT', HSDAT FROM movement_lines
  UNION ALL SELECT 'movement_headers', 'BLDAT', BLDAT FROM movement_headers
  UNION ALL SELECT 'movement_headers', 'BUDAT', BUDAT FROM movement_headers
  UNION ALL SELECT 'movement_headers', 'CPUDT', CPUDT FROM movement_headers
  UNION ALL SELECT 'billing_headers', 'FKDAT', FKDAT FROM billing_headers
  UNION ALL SELECT 'billing_items', 'PRSDT', PRSDT FROM billing_items),
f AS (
  SELECT TableName, ColumnName, x IS NULL OR trim(x) = '' AS blank, coalesce(x = '00.00.0000', false) AS sentinel,
         CASE WHEN regexp_full_match(trim(x), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(trim(x), '%d.%m.%Y') AS DATE) END AS d
  FROM v)
SELECT TableName, ColumnName, count(CASE WHEN blank THEN 1 END) AS Blank,
       count(CASE WHEN NOT blank AND sentinel THEN 1 END) AS Sentinel,
       count(CASE WHEN NOT blank AND NOT sentinel AND d IS NULL THEN 1 END) AS Invalid,
       count(CASE WHEN NOT blank AND NOT sentinel AND d IS NOT NULL THEN 1 END) AS Valid,
       min(CASE WHEN NOT blank AND NOT sentinel THEN d END) AS MinDate,
       max(CASE WHEN NOT blank AND NOT sentinel THEN d END) AS MaxDate
FROM f GROUP BY 1, 2
