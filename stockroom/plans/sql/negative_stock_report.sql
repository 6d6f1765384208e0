-- Item-stores whose level, opening plus movements after the opening month, goes below zero.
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
op AS (SELECT ItemNumber, Warehouse, sum(LBKUM) AS Opening, max(LFGJA * 100 + LFMON) AS ym FROM b GROUP BY 1, 2),
d AS (SELECT ItemNumber, Warehouse, PostingDate AS Day, sum(Sign * Quantity) AS dq FROM t
      WHERE PostingDate IS NOT NULL GROUP BY 1, 2, 3),
lv AS (SELECT d.ItemNumber, d.Warehouse, d.Day, op.Opening,
              op.Opening + sum(d.dq) OVER (PARTITION BY d.ItemNumber, d.Warehouse ORDER BY d.Day) AS Level
       FROM d JOIN op USING (ItemNumber, Warehouse)
       WHERE d.Day >= CAST(make_date(op.ym // 100, op.ym % 100, 1) + INTERVAL 1 MONTH AS DATE))
SELECT ItemNumber, Warehouse, CAST(max(Opening) AS DECIMAL(38,0)) AS Opening,
       min(CASE WHEN Level < 0 THEN Day END) AS FirstNegative, CAST(min(Level) AS DECIMAL(38,0)) AS Lowest
FROM lv GROUP BY 1, 2 HAVING min(CASE WHEN Level < 0 THEN Day END) IS NOT NULL
