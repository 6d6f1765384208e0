-- Items spelled with different zero padding across the ERP extracts.
WITH t AS (
  SELECT trim(MATNR) AS t FROM movement_lines UNION ALL SELECT trim(MATNR) FROM balances
  UNION ALL SELECT trim(MATNR) FROM billing_items)
SELECT regexp_replace(t, '^0+', '') AS ItemNumber, count(DISTINCT t) AS Spellings, count(*) AS Rows
FROM t WHERE t IS NOT NULL GROUP BY 1 HAVING count(DISTINCT t) >= 2
