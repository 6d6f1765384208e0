"""The jobs: weekly feeds, reloads, balances, reports, exports and forecasts.

Every module offers DataFrame-level functions and ``run_*`` jobs that read
the tables of one folder (``<folder>/<table>.parquet``).
"""
