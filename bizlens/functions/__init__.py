"""Column expressions shared by the operators and queries."""

from bizlens.functions.codes import band, decode
from bizlens.functions.numeric import pct, points, ratio, round_ratio_half_up, money
from bizlens.functions.text import is_missing_text, clean_text, parse_int_list, split_tokens
from bizlens.functions.dates import (
    parse_day_month_yy, parse_month_year, parse_timestamp, weekday_name, month_name,
    weekday_sunday0, day_block_week,
)

__all__ = [
    "band", "decode",
    "pct", "points", "ratio", "round_ratio_half_up", "money",
    "is_missing_text", "clean_text", "parse_int_list", "split_tokens",
    "parse_day_month_yy", "parse_month_year", "parse_timestamp", "weekday_name",
    "month_name", "weekday_sunday0", "day_block_week",
]
