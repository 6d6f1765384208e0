-- Documents whose lines have no header.
SELECT l.MBLNR, l.MJAHR, count(*) AS Lines, count(DISTINCT trim(l.WERKS)) AS Warehouses
FROM movement_lines l
WHERE NOT EXISTS (SELECT 1 FROM movement_headers h WHERE h.MBLNR = l.MBLNR AND h.MJAHR = l.MJAHR)
GROUP BY 1, 2
