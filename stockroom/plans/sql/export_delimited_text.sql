-- pos_lines as tab-separated lines, NULL as an empty field.
SELECT concat_ws(chr(9), coalesce(CAST(Company AS VARCHAR), ''), coalesce(CAST(ItemNumber AS VARCHAR), ''), coalesce(CAST(Warehouse AS VARCHAR), ''), coalesce(CAST(CreateDate AS VARCHAR), ''), coalesce(CAST(InvoiceNumber AS VARCHAR), ''), coalesce(CAST(InvoiceQuantity AS VARCHAR), ''), coalesce(CAST(InvoiceType AS VARCHAR), ''), coalesce(CAST(LocalAmount AS VARCHAR), ''), coalesce(CAST(LotNumber AS VARCHAR), '')) AS Line FROM pos_lines
