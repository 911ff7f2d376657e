"""Column-level helpers shared by the operators (all built-in Spark expressions)."""

from daybook.functions.columns import (
    finite_number,
    iso_weekday,
    last_complete_day,
    pct_change,
    utc_day,
    utc_day_of_timestamp,
)

__all__ = [
    "finite_number",
    "iso_weekday",
    "last_complete_day",
    "pct_change",
    "utc_day",
    "utc_day_of_timestamp",
]
