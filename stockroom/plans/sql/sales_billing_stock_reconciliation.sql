-- Units sold, billed and issued per item, store and month.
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
  FROM (SELECT DISTINCT * FROM movement_lines) l LEFT JOIN h ON h.MBLNR = l.MBLNR AND h.MJAHR = l.MJAHR),
units AS (
  SELECT regexp_replace(trim(ItemNumber), '^0+', '') AS i, trim(Warehouse) AS w,
         CAST(try_strptime(CAST(CreateDate AS VARCHAR), '%Y%m%d') AS DATE) AS d, coalesce(InvoiceQuantity, 0) AS s, 0 AS b, 0 AS x
  FROM pos_lines WHERE InvoiceType = 31
  UNION ALL
  SELECT regexp_replace(trim(MATNR), '^0+', ''), trim(WERKS),
         CASE WHEN regexp_full_match(trim(PRSDT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(try_strptime(trim(PRSDT), '%d.%m.%Y') AS DATE) END,
         0, CASE WHEN contains(FKIMG, '-') THEN -1 ELSE 1 END * coalesce(round(try_cast(replace(replace(trim(FKIMG), ',', ''), '-', '') AS DECIMAL(38,6)), 0), 0), 0
  FROM (SELECT DISTINCT * FROM billing_items)
  UNION ALL
  SELECT ItemNumber, Warehouse, PostingDate, 0, 0, Quantity FROM t WHERE Movement = '251')
SELECT i AS ItemNumber, w AS Warehouse, CAST(date_trunc('month', d) AS DATE) AS Month, CAST(sum(s) AS DECIMAL(38,2)) AS Sold,
       CAST(sum(b) AS DECIMAL(38,0)) AS Billed, CAST(sum(x) AS DECIMAL(38,0)) AS Issued,
       CAST(sum(s) - sum(b) AS DECIMAL(38,2)) AS Unbilled, CAST(sum(s) - sum(x) AS DECIMAL(38,2)) AS Unissued
FROM units WHERE d IS NOT NULL GROUP BY ALL
