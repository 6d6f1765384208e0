-- Closing balances at each month end, rolling forward one month at a time (runs as of the 1st of Dec .. Apr).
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
  FROM (SELECT DISTINCT * FROM movement_lines) l LEFT JOIN h ON h.MBLNR = l.MBLNR AND h.MJAHR = l.MJAHR), b0 AS (
  SELECT regexp_replace(trim(MATNR), '^0+', '') AS ItemNumber, trim(BWKEY) AS Warehouse,
         try_cast(trim(LFGJA) AS INTEGER) AS LFGJA, try_cast(trim(LFMON) AS INTEGER) AS LFMON,
         CASE WHEN regexp_full_match(replace(replace(trim(LBKUM), ',', ''), '-', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(round(CAST(replace(replace(trim(LBKUM), ',', ''), '-', '') AS DECIMAL(38,6)), 0) AS DECIMAL(38,0)) * (CASE WHEN contains(trim(LBKUM), '-') THEN -1 ELSE 1 END) ELSE 0 END AS LBKUM, CASE WHEN regexp_full_match(replace(replace(replace(trim(SALK3), ',', ''), '.', ''), '-', ''), '[0-9]+') THEN CAST(replace(replace(replace(trim(SALK3), ',', ''), '.', ''), '-', '') AS DECIMAL(38,0)) * (CASE WHEN contains(trim(SALK3), '-') THEN -1 ELSE 1 END) ELSE 0 END AS SALK3
  FROM balances),
r1_p AS (
  SELECT DISTINCT ItemNumber, Warehouse, LFGJA, LFMON,
         CASE WHEN LFMON BETWEEN 1 AND 12 THEN CAST(make_date(LFGJA, LFMON, 1) + INTERVAL 1 MONTH AS DATE) END AS s
  FROM b0),
r1_m AS (
  SELECT p.ItemNumber, p.Warehouse, p.LFGJA, p.LFMON, sum(t.Sign * t.Quantity) AS dq, sum(t.Sign * t.Value) AS dv,
         count(*) AS n
  FROM r1_p p JOIN t ON t.ItemNumber = p.ItemNumber AND t.Warehouse = p.Warehouse
   AND t.PostingDate >= p.s AND t.PostingDate <= DATE '2023-11-30'
  GROUP BY 1, 2, 3, 4),
r1 AS (
  SELECT b.ItemNumber, b.Warehouse,
         CAST(CASE WHEN mv.n > 0 THEN 2023 ELSE b.LFGJA END AS INTEGER) AS LFGJA,
         CAST(CASE WHEN mv.n > 0 THEN 11 ELSE b.LFMON END AS INTEGER) AS LFMON,
         CAST(CASE WHEN mv.n > 0 THEN b.LBKUM + mv.dq ELSE b.LBKUM END AS DECIMAL(38,0)) AS LBKUM,
         CAST(CASE WHEN mv.n > 0 THEN b.SALK3 + mv.dv ELSE b.SALK3 END AS DECIMAL(38,0)) AS SALK3
  FROM b0 b LEFT JOIN r1_m mv ON mv.ItemNumber = b.ItemNumber AND mv.Warehouse = b.Warehouse
    AND mv.LFGJA = b.LFGJA AND mv.LFMON = b.LFMON),r2_p AS (
  SELECT DISTINCT ItemNumber, Warehouse, LFGJA, LFMON,
         CASE WHEN LFMON BETWEEN 1 AND 12 THEN CAST(make_date(LFGJA, LFMON, 1) + INTERVAL 1 MONTH AS DATE) END AS s
  FROM r1),
r2_m AS (
  SELECT p.ItemNumber, p.Warehouse, p.LFGJA, p.LFMON, sum(t.Sign * t.Quantity) AS dq, sum(t.Sign * t.Value) AS dv,
         count(*) AS n
  FROM r2_p p JOIN t ON t.ItemNumber = p.ItemNumber AND t.Warehouse = p.Warehouse
   AND t.PostingDate >= p.s AND t.PostingDate <= DATE '2023-12-31'
  GROUP BY 1, 2, 3, 4),
r2 AS (
  SELECT b.ItemNumber, b.Warehouse,
         CAST(CASE WHEN mv.n > 0 THEN 2023 ELSE b.LFGJA END AS INTEGER) AS LFGJA,
         CAST(CASE WHEN mv.n > 0 THEN 12 ELSE b.LFMON END AS INTEGER) AS LFMON,
         CAST(CASE WHEN mv.n > 0 THEN b.LBKUM + mv.dq ELSE b.LBKUM END AS DECIMAL(38,0)) AS LBKUM,
         CAST(CASE WHEN mv.n > 0 THEN b.SALK3 + mv.dv ELSE b.SALK3 END AS DECIMAL(38,0)) AS SALK3
  FROM r1 b LEFT JOIN r2_m mv ON mv.ItemNumber = b.ItemNumber AND mv.Warehouse = b.Warehouse
    AND mv.LFGJA = b.LFGJA AND mv.LFMON = b.LFMON),r3_p AS (
  SELECT DISTINCT ItemNumber, Warehouse, LFGJA, LFMON,
         CASE WHEN LFMON BETWEEN 1 AND 12 THEN CAST(make_date(LFGJA, LFMON, 1) + INTERVAL 1 MONTH AS DATE) END AS s
  FROM r2),
r3_m AS (
  SELECT p.ItemNumber, p.Warehouse, p.LFGJA, p.LFMON, sum(t.Sign * t.Quantity) AS dq, sum(t.Sign * t.Value) AS dv,
         count(*) AS n
  FROM r3_p p JOIN t ON t.ItemNumber = p.ItemNumber AND t.Warehouse = p.Warehouse
   AND t.PostingDate >= p.s AND t.PostingDate <= DATE '2024-01-31'
  GROUP BY 1, 2, 3, 4),
r3 AS (
  SELECT b.ItemNumber, b.Warehouse,
         CAST(CASE WHEN mv.n > 0 THEN 2024 ELSE b.LFGJA END AS INTEGER) AS LFGJA,
         CAST(CASE WHEN mv.n > 0 THEN 1 ELSE b.LFMON END AS INTEGER) AS LFMON,
         CAST(CASE WHEN mv.n > 0 THEN b.LBKUM + mv.dq ELSE b.LBKUM END AS DECIMAL(38,0)) AS LBKUM,
         CAST(CASE WHEN mv.n > 0 THEN b.SALK3 + mv.dv ELSE b.SALK3 END AS DECIMAL(38,0)) AS SALK3
  FROM r2 b LEFT JOIN r3_m mv ON mv.ItemNumber = b.ItemNumber AND mv.Warehouse = b.Warehouse
    AND mv.LFGJA = b.LFGJA AND mv.LFMON = b.LFMON),r4_p AS (
  SELECT DISTINCT ItemNumber, Warehouse, LFGJA, LFMON,
         CASE WHEN LFMON BETWEEN 1 AND 12 THEN CAST(make_date(LFGJA, LFMON, 1) + INTERVAL 1 MONTH AS DATE) END AS s
  FROM r3),
r4_m AS (
  SELECT p.ItemNumber, p.Warehouse, p.LFGJA, p.LFMON, sum(t.Sign * t.Quantity) AS dq, sum(t.Sign * t.Value) AS dv,
         count(*) AS n
  FROM r4_p p JOIN t ON t.ItemNumber = p.ItemNumber AND t.Warehouse = p.Warehouse
   AND t.PostingDate >= p.s AND t.PostingDate <= DATE '2024-02-29'
  GROUP BY 1, 2, 3, 4),
r4 AS (
  SELECT b.ItemNumber, b.Warehouse,
         CAST(CASE WHEN mv.n > 0 THEN 2024 ELSE b.LFGJA END AS INTEGER) AS LFGJA,
         CAST(CASE WHEN mv.n > 0 THEN 2 ELSE b.LFMON END AS INTEGER) AS LFMON,
         CAST(CASE WHEN mv.n > 0 THEN b.LBKUM + mv.dq ELSE b.LBKUM END AS DECIMAL(38,0)) AS LBKUM,
         CAST(CASE WHEN mv.n > 0 THEN b.SALK3 + mv.dv ELSE b.SALK3 END AS DECIMAL(38,0)) AS SALK3
  FROM r3 b LEFT JOIN r4_m mv ON mv.ItemNumber = b.ItemNumber AND mv.Warehouse = b.Warehouse
    AND mv.LFGJA = b.LFGJA AND mv.LFMON = b.LFMON),r5_p AS (
  SELECT DISTINCT ItemNumber, Warehouse, LFGJA, LFMON,
         CASE WHEN LFMON BETWEEN 1 AND 12 THEN CAST(make_date(LFGJA, LFMON, 1) + INTERVAL 1 MONTH AS DATE) END AS s
  FROM r4),
r5_m AS (
  SELECT p.ItemNumber, p.Warehouse, p.LFGJA, p.LFMON, sum(t.Sign * t.Quantity) AS dq, sum(t.Sign * t.Value) AS dv,
         count(*) AS n
  FROM r5_p p JOIN t ON t.ItemNumber = p.ItemNumber AND t.Warehouse = p.Warehouse
   AND t.PostingDate >= p.s AND t.PostingDate <= DATE '2024-03-31'
  GROUP BY 1, 2, 3, 4),
r5 AS (
  SELECT b.ItemNumber, b.Warehouse,
         CAST(CASE WHEN mv.n > 0 THEN 2024 ELSE b.LFGJA END AS INTEGER) AS LFGJA,
         CAST(CASE WHEN mv.n > 0 THEN 3 ELSE b.LFMON END AS INTEGER) AS LFMON,
         CAST(CASE WHEN mv.n > 0 THEN b.LBKUM + mv.dq ELSE b.LBKUM END AS DECIMAL(38,0)) AS LBKUM,
         CAST(CASE WHEN mv.n > 0 THEN b.SALK3 + mv.dv ELSE b.SALK3 END AS DECIMAL(38,0)) AS SALK3
  FROM r4 b LEFT JOIN r5_m mv ON mv.ItemNumber = b.ItemNumber AND mv.Warehouse = b.Warehouse
    AND mv.LFGJA = b.LFGJA AND mv.LFMON = b.LFMON)
SELECT DATE '2023-11-30' AS MonthEnd, ItemNumber, Warehouse, LFGJA, LFMON, LBKUM, SALK3, CASE WHEN LBKUM <> 0 THEN CAST(round(CAST(SALK3 AS DOUBLE) / CAST(LBKUM AS DOUBLE)) AS DECIMAL(38,0)) END AS UnitCost FROM r1
UNION ALL
SELECT DATE '2023-12-31' AS MonthEnd, ItemNumber, Warehouse, LFGJA, LFMON, LBKUM, SALK3, CASE WHEN LBKUM <> 0 THEN CAST(round(CAST(SALK3 AS DOUBLE) / CAST(LBKUM AS DOUBLE)) AS DECIMAL(38,0)) END AS UnitCost FROM r2
UNION ALL
SELECT DATE '2024-01-31' AS MonthEnd, ItemNumber, Warehouse, LFGJA, LFMON, LBKUM, SALK3, CASE WHEN LBKUM <> 0 THEN CAST(round(CAST(SALK3 AS DOUBLE) / CAST(LBKUM AS DOUBLE)) AS DECIMAL(38,0)) END AS UnitCost FROM r3
UNION ALL
SELECT DATE '2024-02-29' AS MonthEnd, ItemNumber, Warehouse, LFGJA, LFMON, LBKUM, SALK3, CASE WHEN LBKUM <> 0 THEN CAST(round(CAST(SALK3 AS DOUBLE) / CAST(LBKUM AS DOUBLE)) AS DECIMAL(38,0)) END AS UnitCost FROM r4
UNION ALL
SELECT DATE '2024-03-31' AS MonthEnd, ItemNumber, Warehouse, LFGJA, LFMON, LBKUM, SALK3, CASE WHEN LBKUM <> 0 THEN CAST(round(CAST(SALK3 AS DOUBLE) / CAST(LBKUM AS DOUBLE)) AS DECIMAL(38,0)) END AS UnitCost FROM r5
