-- Rows of each data-named output sales_<store>.
SELECT 'sales_' || coalesce(trim(Warehouse), '') AS FileName, count(*) AS Rows FROM pos_lines GROUP BY 1
