-- Empty, unparsable, decimal and trailing-minus counts per ERP number column.
WITH v AS (
  SELECT 'movement_lines' AS TableName, 'DMBTR' AS ColumnName, DMBTR AS x FROM movement_lines
  UNION ALL SELECT 'movement_lines', 'MENGE', MENGE FROM movement_lines
  UNION ALL SELECT 'balances', 'LBKUM', LBKUM FROM balances
  UNION ALL SELECT 'balances', 'SALK3', SALK3 FROM balances
  UNION ALL SELECT 'billing_items', 'WAVWR', WAVWR FROM billing_items),
f AS (
  SELECT TableName, ColumnName, x IS NULL OR trim(x) = '' AS blank,
         coalesce(regexp_full_match(trim(x), '-?[0-9][0-9,]*(\.[0-9]+)?|[0-9][0-9,]*(\.[0-9]+)?-'), false) AS ok,
         trim(x) AS t
  FROM v)
SELECT TableName, ColumnName, count(*) AS Rows, count(CASE WHEN blank THEN 1 END) AS Nulls,
       count(CASE WHEN NOT blank AND NOT ok THEN 1 END) AS Unparsable,
       count(CASE WHEN NOT blank AND ok AND regexp_matches(t, '\.[0-9]*[1-9]') THEN 1 END) AS Decimals,
       count(CASE WHEN NOT blank AND ok AND ends_with(t, '-') THEN 1 END) AS TrailingMinus
FROM f GROUP BY 1, 2
