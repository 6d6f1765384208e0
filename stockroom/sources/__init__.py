"""Reading tables and extract files; writing text, named files, workbooks and databases."""
