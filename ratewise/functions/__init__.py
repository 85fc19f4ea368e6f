"""Column expressions used by the operators: text validation and the rating model's formulas."""

from ratewise.functions.scoring import (
    PENALTY_HEIGHT,
    SCALE_HIGH,
    SCALE_LOW,
    baseline,
    normalized_deviation,
    popularity_penalty,
    popularity_x,
    rank_score,
    scale,
    utc_date,
)
from ratewise.functions.text import (
    as_decimal_number,
    as_whole_number,
    split_first_last_comma,
    trim_blank,
    trim_control,
)

__all__ = [
    "PENALTY_HEIGHT",
    "SCALE_HIGH",
    "SCALE_LOW",
    "as_decimal_number",
    "as_whole_number",
    "baseline",
    "normalized_deviation",
    "popularity_penalty",
    "popularity_x",
    "rank_score",
    "scale",
    "split_first_last_comma",
    "trim_blank",
    "trim_control",
    "utc_date",
]
