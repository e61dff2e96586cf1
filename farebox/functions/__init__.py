"""Column expressions: periods and file names, trip durations and calendar columns."""

from farebox.functions.periods import (
    DEFAULT_PREFIX,
    file_month_key,
    in_file_month,
    in_period,
    month_key,
    month_sequence,
    monthly_name_pattern,
    next_period,
    period_end,
    period_file_name,
    period_file_url,
    period_from_file_name,
    period_of,
    period_start,
)
from farebox.functions.trips import (
    derived_columns,
    pickup_day_name,
    pickup_day_of_week,
    pickup_hour,
    pickup_month,
    pickup_month_name,
    pickup_quarter,
    pickup_year,
    trip_duration_minutes,
    trip_seconds,
)

__all__ = [
    "DEFAULT_PREFIX",
    "derived_columns",
    "file_month_key",
    "in_file_month",
    "month_key",
    "in_period",
    "month_sequence",
    "monthly_name_pattern",
    "next_period",
    "period_end",
    "period_file_name",
    "period_file_url",
    "period_from_file_name",
    "period_of",
    "period_start",
    "pickup_day_name",
    "pickup_day_of_week",
    "pickup_hour",
    "pickup_month",
    "pickup_month_name",
    "pickup_quarter",
    "pickup_year",
    "trip_duration_minutes",
    "trip_seconds",
]
