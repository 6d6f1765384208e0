"""Column expressions: ERP number text, dates and calendar, prices."""

from stockroom.functions.dates import (
    as_date, date_lit, day_number, erp_date, feed_date, last_week, last_weeks,
    month_first, month_last, month_start, next_period_start, pos_date,
    prior_month_end, timestamp_ntz_lit, week_start,
)
from stockroom.functions.numbers import (
    amount, clean_code, item_number, number_text_is_valid, quantity,
)

__all__ = [
    "amount", "as_date", "clean_code", "date_lit", "day_number", "erp_date",
    "feed_date", "item_number", "last_week", "last_weeks",
    "month_first", "month_last", "month_start", "next_period_start",
    "number_text_is_valid", "pos_date", "prior_month_end", "quantity",
    "timestamp_ntz_lit", "week_start",
]
