-- Documents with conflicting header versions and the posting date chosen.
WITH v AS (
  SELECT MBLNR, MJAHR, count(*) AS Versions, count(DISTINCT BUDAT) AS PostingDates
  FROM (SELECT DISTINCT * FROM movement_headers) GROUP BY 1, 2 HAVING count(*) >= 2),
c AS (
  SELECT MBLNR, MJAHR, BUDAT AS ChosenBUDAT FROM (
    SELECT *, row_number() OVER (PARTITION BY MBLNR, MJAHR ORDER BY
        CASE WHEN regexp_full_match(trim(CPUDT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
             THEN CAST(try_strptime(trim(CPUDT), '%d.%m.%Y') AS DATE) END DESC NULLS LAST,
        CPUTM DESC NULLS LAST, BUDAT DESC NULLS LAST, BLDAT DESC NULLS LAST) AS rn
    FROM movement_headers) WHERE rn = 1)
SELECT v.MBLNR, v.MJAHR, v.Versions, v.PostingDates, c.ChosenBUDAT FROM v JOIN c USING (MBLNR, MJAHR)
