-- Movement lines delivered more than once; Identical when all copies are equal.
WITH v AS (SELECT MBLNR, MJAHR, ZEILE, count(*) AS n FROM (SELECT DISTINCT * FROM movement_lines) GROUP BY 1, 2, 3),
c AS (SELECT MBLNR, MJAHR, ZEILE, count(*) AS Copies FROM movement_lines GROUP BY 1, 2, 3)
SELECT c.MBLNR, c.MJAHR, c.ZEILE, c.Copies, v.n = 1 AS Identical
FROM c JOIN v USING (MBLNR, MJAHR, ZEILE) WHERE c.Copies > 1
