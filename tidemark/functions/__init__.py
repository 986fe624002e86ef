"""Shared column expressions used across operators."""

from tidemark.functions.common import (
    CANCELLED_STATUSES,
    MONEY_TYPE,
    day_diff,
    money_sum,
    month_start,
    norm_text,
    ntz_lit,
    ratio_or_zero,
    to_ntz,
    trim_spaces,
    valid_order,
)

__all__ = [
    "CANCELLED_STATUSES",
    "MONEY_TYPE",
    "day_diff",
    "money_sum",
    "month_start",
    "norm_text",
    "ntz_lit",
    "ratio_or_zero",
    "to_ntz",
    "trim_spaces",
    "valid_order",
]
