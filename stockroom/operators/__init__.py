"""Relational building blocks shared by the jobs."""

from stockroom.operators.asof import as_of_lookup
from stockroom.operators.discounts import allocate_discount, return_lines_eligible, sale_lines
from stockroom.operators.movements import (
    choose_headers, distinct_typed, monthly_net, net_movements, stamp_header_dates, type_movements,
)
from stockroom.operators.ranking import first_per_key, latest_per_key, top_n_per_key
from stockroom.operators.sequences import running_share
from stockroom.operators.stores import (
    active_stores, match_shops, shop_by_equal_code, shop_code_map,
)

__all__ = [
    "active_stores", "allocate_discount", "as_of_lookup", "choose_headers",
    "distinct_typed", "first_per_key", "latest_per_key",
    "match_shops", "monthly_net", "net_movements",
     "return_lines_eligible",
    "running_share", "sale_lines", "shop_by_equal_code", "shop_code_map", "stamp_header_dates",
    "top_n_per_key", "type_movements",
]
