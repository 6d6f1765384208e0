"""stockroom: retail ERP and point-of-sale data jobs on Apache Spark.

The package turns raw ERP extracts (material documents, billing documents,
stock balances) and point-of-sale, catalogue and door-counter tables into
weekly feeds, maintained history tables and analytical reports.  Every job is
a function from DataFrames to DataFrames, so Catalyst plans each one whole.

Subpackages:

* ``functions``  - Column expressions: text-to-number, ERP dates, calendar, prices.
* ``operators``  - Reusable relational building blocks (ranking, as-of lookups,
  store-code matching, discount allocation, table maintenance).
* ``sources``    - Reading extracts and tables; writing delimited text,
  named files, workbooks and database tables.
* ``plans``      - The jobs themselves: feeds, reloads, balances and reports.
* ``streaming``  - Incremental ingest and continuously maintained aggregates.
"""

from stockroom.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
