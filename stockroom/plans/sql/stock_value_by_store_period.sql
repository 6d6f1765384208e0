-- Balance rows, quantity, value and negative rows per store and period.
WITH b AS (
  SELECT regexp_replace(trim(MATNR), '^0+', '') AS ItemNumber, trim(BWKEY) AS Warehouse,
         try_cast(trim(LFGJA) AS INTEGER) AS LFGJA, try_cast(trim(LFMON) AS INTEGER) AS LFMON,
         CASE WHEN regexp_full_match(replace(replace(trim(LBKUM), ',', ''), '-', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(replace(replace(trim(LBKUM), ',', ''), '-', '') AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) * (CASE WHEN contains(trim(LBKUM), '-') THEN -1 ELSE 1 END) ELSE 0 END AS LBKUM, CASE WHEN regexp_full_match(replace(replace(replace(trim(SALK3), ',', ''), '.', ''), '-', ''), '[0-9]+') THEN CAST(replace(replace(replace(trim(SALK3), ',', ''), '.', ''), '-', '') AS DECIMAL(38,0)) * (CASE WHEN contains(trim(SALK3), '-') THEN -1 ELSE 1 END) ELSE 0 END AS SALK3
  FROM balances)
SELECT Warehouse, LFGJA, LFMON, count(*) AS Items, CAST(sum(LBKUM) AS DECIMAL(38,0)) AS Quantity,
       CAST(sum(SALK3) AS DECIMAL(38,0)) AS Value, count(CASE WHEN LBKUM < 0 THEN 1 END) AS NegativeRows
FROM b GROUP BY 1, 2, 3
