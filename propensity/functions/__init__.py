"""Column builders: pure Spark SQL expressions, evaluated inside whole-stage codegen."""
from propensity.functions.dates import (
    day_text_is_valid,
    is_weekend,
    iso_weekday,
    parse_day_text,
    redeemed_within,
    weekday,
)
from propensity.functions.discount import (
    discount_rate,
    discount_text_is_valid,
    is_threshold,
    min_spend,
)

__all__ = [
    "day_text_is_valid",
    "is_weekend",
    "iso_weekday",
    "parse_day_text",
    "redeemed_within",
    "weekday",
    "discount_rate",
    "discount_text_is_valid",
    "is_threshold",
    "min_spend",
]
