"""Column expressions used across the trip tables."""

from farelane.functions.columns import (
    borough_by_ranges,
    day_of_week,
    duration_minutes,
    event_date,
    hour_key,
    hour_timestamp,
    is_weekend,
    row_fingerprint,
    second_key,
    surrogate_key,
    timestamp_text,
    zone_label,
)
from farelane.functions.predicates import (
    definitely,
    fact_valid,
    forward_interval,
    is_finite,
    non_negative,
    positive,
)

__all__ = [
    "borough_by_ranges",
    "day_of_week",
    "definitely",
    "duration_minutes",
    "event_date",
    "fact_valid",
    "forward_interval",
    "hour_key",
    "hour_timestamp",
    "is_finite",
    "is_weekend",
    "non_negative",
    "positive",
    "row_fingerprint",
    "second_key",
    "surrogate_key",
    "timestamp_text",
    "zone_label",
]
