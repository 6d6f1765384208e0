-- Each item-store balance of its latest period against all movements posted up to that period's end.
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
lp AS (SELECT ItemNumber, Warehouse, max(LFGJA * 100 + LFMON) AS ym FROM b GROUP BY 1, 2),
bal AS (SELECT b.ItemNumber, b.Warehouse, lp.ym, sum(b.LBKUM) AS Balance, sum(b.SALK3) AS BalanceValue
        FROM b JOIN lp ON lp.ItemNumber = b.ItemNumber AND lp.Warehouse = b.Warehouse AND b.LFGJA * 100 + b.LFMON = lp.ym
        GROUP BY 1, 2, 3),
pe AS (SELECT *, CAST(make_date(ym // 100, ym % 100, 1) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS PeriodEnd FROM bal),
mv AS (SELECT pe.ItemNumber, pe.Warehouse, sum(t.Sign * t.Quantity) AS Moved, sum(t.Sign * t.Value) AS MovedValue
       FROM pe JOIN t ON t.ItemNumber = pe.ItemNumber AND t.Warehouse = pe.Warehouse AND t.PostingDate <= pe.PeriodEnd
       GROUP BY 1, 2)
SELECT pe.ItemNumber, pe.Warehouse, pe.PeriodEnd, CAST(Balance AS DECIMAL(38,0)) AS Balance,
       CAST(BalanceValue AS DECIMAL(38,0)) AS BalanceValue, CAST(coalesce(Moved, 0) AS DECIMAL(38,0)) AS Moved,
       CAST(coalesce(MovedValue, 0) AS DECIMAL(38,0)) AS MovedValue,
       CAST(Balance - coalesce(Moved, 0) AS DECIMAL(38,0)) AS Difference
FROM pe LEFT JOIN mv USING (ItemNumber, Warehouse)
