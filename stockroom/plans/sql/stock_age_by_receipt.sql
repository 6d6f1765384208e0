-- What receipts of which day the stock on hand at the end of February 2024 stems from, first in first out.
WITH h AS (
  SELECT MBLNR, MJAHR, BLDAT, BUDAT FROM (
    SELECT *, row_number() OVER (PARTITION BY MBLNR, MJAHR ORDER BY
        CASE WHEN regexp_full_match(trim(CPUDT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(CPUDT), '%d.%m.%Y') AS DATE) END DESC NULLS LAST, CPUTM DESC NULLS LAST, BUDAT DESC NULLS LAST, BLDAT DESC NULLS LAST) AS rn
    FROM movement_headers) WHERE rn = 1),
t AS (
  SELECT l.MBLNR, l.MJAHR, l.ZEILE, trim(l.BWART) AS Movement, regexp_replace(trim(l.MATNR), '^0+', '') AS ItemNumber,
         trim(l.WERKS) AS Warehouse, CASE WHEN l.SHKZG = 'H' THEN -1 ELSE 1 END AS Sign,
         CASE WHEN regexp_full_match(replace(replace(trim(l.MENGE), ',', ''), '-', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(replace(replace(trim(l.MENGE), ',', ''), '-', '') AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) * (CASE WHEN contains(trim(l.MENGE), '-') THEN -1 ELSE 1 END) ELSE 0 END AS Quantity, CASE WHEN regexp_full_match(replace(replace(replace(trim(l.DMBTR), ',', ''), '.', ''), '-', ''), '[0-9]+') THEN CAST(replace(replace(replace(trim(l.DMBTR), ',', ''), '.', ''), '-', '') AS DECIMAL(38,0)) * (CASE WHEN contains(trim(l.DMBTR), '-') THEN -1 ELSE 1 END) ELSE 0 END AS Value,
         CASE WHEN regexp_full_match(trim(CASE WHEN h.MBLNR IS NOT NULL THEN h.BUDAT ELSE l.HSDAT END), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(CASE WHEN h.MBLNR IS NOT NULL THEN h.BUDAT ELSE l.HSDAT END), '%d.%m.%Y') AS DATE) END AS PostingDate
  FROM (SELECT DISTINCT * FROM movement_lines) l LEFT JOIN h ON h.MBLNR = l.MBLNR AND h.MJAHR = l.MJAHR), b AS (
  SELECT regexp_replace(trim(MATNR), '^0+', '') AS ItemNumber, trim(BWKEY) AS Warehouse,
         try_cast(trim(LFGJA) AS INTEGER) AS LFGJA, try_cast(trim(LFMON) AS INTEGER) AS LFMON,
         CASE WHEN regexp_full_match(replace(replace(trim(LBKUM), ',', ''), '-', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(replace(replace(trim(LBKUM), ',', ''), '-', '') AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) * (CASE WHEN contains(trim(LBKUM), '-') THEN -1 ELSE 1 END) ELSE 0 END AS LBKUM, CASE WHEN regexp_full_match(replace(replace(replace(trim(SALK3), ',', ''), '.', ''), '-', ''), '[0-9]+') THEN CAST(replace(replace(replace(trim(SALK3), ',', ''), '.', ''), '-', '') AS DECIMAL(38,0)) * (CASE WHEN contains(trim(SALK3), '-') THEN -1 ELSE 1 END) ELSE 0 END AS SALK3
  FROM balances),
held AS (SELECT ItemNumber, Warehouse, sum(LBKUM + coalesce((SELECT sum(Sign * Quantity) FROM t WHERE t.ItemNumber = b.ItemNumber
    AND t.Warehouse = b.Warehouse AND PostingDate <= DATE '2024-02-29'
    AND year(PostingDate) * 100 + month(PostingDate) > LFGJA * 100 + LFMON), 0)) AS held FROM b GROUP BY ALL HAVING held > 0),
r AS (SELECT ItemNumber, Warehouse, PostingDate AS day, sum(Sign * Quantity) AS units FROM t
      WHERE Sign * Quantity > 0 AND PostingDate <= DATE '2024-02-29' GROUP BY ALL),
covered AS (SELECT held.*, r.day, least(r.units, held - coalesce((SELECT sum(units) FROM r later WHERE later.ItemNumber = r.ItemNumber
    AND later.Warehouse = r.Warehouse AND later.day > r.day), 0)) AS remaining FROM r JOIN held USING (ItemNumber, Warehouse))
SELECT ItemNumber, Warehouse, day AS ReceiptDate, CAST(remaining AS DECIMAL(38,0)) AS Remaining,
       CAST(DATE '2024-02-29' - day AS INTEGER) AS AgeDays FROM covered WHERE remaining > 0
UNION ALL
SELECT ItemNumber, Warehouse, NULL, CAST(held - coalesce(units, 0) AS DECIMAL(38,0)), NULL
FROM held LEFT JOIN (SELECT ItemNumber, Warehouse, sum(units) AS units FROM r GROUP BY ALL) USING (ItemNumber, Warehouse)
WHERE held > coalesce(units, 0)
