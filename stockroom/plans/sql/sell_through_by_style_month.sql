-- Units sold through the tills against units received, per style and month.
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
  FROM (SELECT DISTINCT * FROM movement_lines) l LEFT JOIN h ON h.MBLNR = l.MBLNR AND h.MJAHR = l.MJAHR), lpv AS (
  SELECT Company, ItemNumber, Specification1, DimensionX, DimensionY FROM (
    SELECT *, row_number() OVER (PARTITION BY Company, ItemNumber ORDER BY CreateDate DESC,
        Specification1 ASC NULLS FIRST, DimensionX ASC NULLS FIRST, DimensionY ASC NULLS FIRST) AS rn
    FROM products WHERE trim(BusinessArea) = '10') WHERE rn = 1),
st AS (SELECT ItemNumber, min(Specification1) AS Style FROM lpv GROUP BY 1)
SELECT st.Style, CAST(date_trunc('month', t.PostingDate) AS DATE) AS Month,
       CAST(coalesce(sum(CASE WHEN Movement = '101' THEN Quantity END), 0) AS DECIMAL(38,0)) AS Received,
       CAST(coalesce(sum(CASE WHEN Movement = '251' THEN Quantity WHEN Movement = '252' THEN -Quantity END), 0)
            AS DECIMAL(38,0)) AS Sold,
       CASE WHEN coalesce(sum(CASE WHEN Movement = '101' THEN Quantity END), 0) <> 0
            THEN CAST(coalesce(sum(CASE WHEN Movement = '251' THEN Quantity WHEN Movement = '252' THEN -Quantity END), 0)
                      AS DOUBLE) / CAST(sum(CASE WHEN Movement = '101' THEN Quantity END) AS DOUBLE) END AS SellThrough
FROM t JOIN st USING (ItemNumber)
WHERE t.PostingDate IS NOT NULL AND Movement IN ('101', '251', '252') AND st.Style IS NOT NULL
GROUP BY 1, 2
