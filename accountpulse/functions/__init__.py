"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from accountpulse.functions.dates import (
    age_days,
    leading_date,
    text_at_or_after,
    valid_timestamp,
    window_start,
)
from accountpulse.functions.rounding import floor_div, round_half_up_ratio, scaled_int

__all__ = [
    "age_days",
    "floor_div",
    "leading_date",
    "round_half_up_ratio",
    "scaled_int",
    "text_at_or_after",
    "valid_timestamp",
    "window_start",
]
