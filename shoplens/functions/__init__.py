"""Column expressions shared by the operators: text, time, exact arithmetic, ranking."""

from shoplens.functions.exact import (
    exact_mean,
    integral,
    money,
    money_mean,
    money_per,
    money_sum,
    money_total,
    percent_of,
    rounded_ratio,
)
from shoplens.functions.ranking import preview, share_of_total, top_k
from shoplens.functions.scalars import (
    line_total,
    parse_event_time,
    rating_band,
    trim_spaces,
)

__all__ = [
    "exact_mean", "integral", "money", "money_mean", "money_per", "money_sum", "money_total", "percent_of", "rounded_ratio",
    "preview", "share_of_total", "top_k", "line_total", "parse_event_time", "rating_band", "trim_spaces",
]
