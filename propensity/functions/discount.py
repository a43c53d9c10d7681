"""Discount texts: ``A:B`` means "spend A, save B"; a plain number is the fraction paid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid discount text: "A:B" with unsigned integers and A > 0, or an unsigned
# decimal number.  Nothing else (no white space, no other colon, no sign).
VALID_DISCOUNT_PATTERN = r"\A([0-9]*[1-9][0-9]*:[0-9]+|[0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_text_is_valid(spec: Column | str) -> Column:
    """True for a well-formed discount text, false otherwise, null for null."""
    return _col(spec).rlike(VALID_DISCOUNT_PATTERN)


def is_threshold(spec: Column | str) -> Column:
    """1 if the text is of the "spend A, save B" kind, else 0 (null gives 0)."""
    return F.when(_col(spec).contains(":"), F.lit(1)).otherwise(F.lit(0))


def min_spend(spec: Column | str) -> Column:
    """A of ``A:B``, else -1; null if A does not fit an int."""
    s = _col(spec)
    return F.when(s.contains(":"), F.substring_index(s, ":", 1).try_cast("int")).otherwise(F.lit(-1))


def discount_rate(spec: Column | str) -> Column:
    """Fraction of the price paid: (A - B) / A for ``A:B``, the number itself otherwise."""
    s = _col(spec)
    spend = F.substring_index(s, ":", 1).cast("double")
    save = F.substring_index(s, ":", -1).cast("double")
    return F.when(s.contains(":"), (spend - save) / spend).otherwise(s.cast("double"))
