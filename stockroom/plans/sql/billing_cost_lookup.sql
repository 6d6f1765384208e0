-- Cost per POS invoice, item and store from billing documents of 2024-03-04..2024-03-10.
WITH hd AS (
  SELECT DISTINCT VBELN, trim(XBLNR) AS InvoiceNumber FROM billing_headers
  WHERE CASE WHEN regexp_full_match(trim(FKDAT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(FKDAT), '%d.%m.%Y') AS DATE) END BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'),
it AS (
  SELECT VBELN, regexp_replace(trim(MATNR), '^0+', '') AS ItemNumber, trim(WERKS) AS Warehouse,
         CASE WHEN regexp_full_match(trim(PRSDT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(PRSDT), '%d.%m.%Y') AS DATE) END AS PRSDT,
         CASE WHEN regexp_full_match(replace(replace(trim(WAVWR), ',', ''), '.', ''), '-?[0-9]+') THEN CAST(replace(replace(trim(WAVWR), ',', ''), '.', '') AS DECIMAL(38,0)) ELSE 0 END AS UnitCost
  FROM billing_items WHERE CASE WHEN regexp_full_match(trim(PRSDT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(PRSDT), '%d.%m.%Y') AS DATE) END BETWEEN DATE '2024-03-04' AND DATE '2024-03-10')
SELECT InvoiceNumber, ItemNumber, Warehouse, PRSDT, UnitCost FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNumber, ItemNumber, Warehouse ORDER BY PRSDT DESC, UnitCost DESC) AS rn
  FROM it JOIN hd USING (VBELN)) WHERE rn = 1
