"""Column-level helpers shared by every operator."""

from bourse.functions.scalar import (
    color_of,
    dayoff_of,
    fetch_hhmm,
    folder_day,
    is_weekday,
    normalise_symbol,
    pct_change,
    round_ratio,
    scale_price_exact,
    scale_price_float,
    strict_date,
    stripped,
    valid_symbol,
    weekday_name,
    whole_number,
)

__all__ = [
    "color_of",
    "dayoff_of",
    "fetch_hhmm",
    "folder_day",
    "is_weekday",
    "normalise_symbol",
    "pct_change",
    "round_ratio",
    "scale_price_exact",
    "scale_price_float",
    "strict_date",
    "stripped",
    "valid_symbol",
    "weekday_name",
    "whole_number",
]
