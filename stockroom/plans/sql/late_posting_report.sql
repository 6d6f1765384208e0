-- Documents entered at least 3 days after posting, per entry week.
WITH d AS (
  SELECT DISTINCT MBLNR, MJAHR, BUDAT, CPUDT FROM movement_headers),
p AS (
  SELECT CASE WHEN regexp_full_match(trim(BUDAT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(trim(BUDAT), '%d.%m.%Y') AS DATE) END AS b,
         CASE WHEN regexp_full_match(trim(CPUDT), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
              THEN CAST(try_strptime(trim(CPUDT), '%d.%m.%Y') AS DATE) END AS c
  FROM d)
SELECT CAST(date_trunc('week', c) AS DATE) AS EntryWeek, count(*) AS Documents,
       CAST(max(c - b) AS INTEGER) AS MaxLag,
       count(CASE WHEN date_trunc('month', b) < date_trunc('month', c) THEN 1 END) AS ClosedMonth
FROM p WHERE b IS NOT NULL AND c IS NOT NULL AND c - b >= 3
GROUP BY 1
