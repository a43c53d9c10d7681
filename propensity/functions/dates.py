"""Day texts (``yyyyMMdd``, optionally ``.0``), weekdays and the redemption horizon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eight digits, optionally followed by ".0" as some exports write them.
DAY_TEXT_PATTERN = r"\A[0-9]{8}(\.0)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_text(text: Column | str) -> Column:
    """The calendar day of a valid day text; null for null or invalid text."""
    t = _col(text)
    return F.when(t.rlike(DAY_TEXT_PATTERN), F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))


def day_text_is_valid(text: Column | str) -> Column:
    """True if the text is eight digits forming a real day (optionally ``.0``)."""
    return parse_day_text(text).isNotNull()


def weekday(day: Column | str) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_col(day))


def iso_weekday(day: Column | str) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(_col(day)) + F.lit(1)


def is_weekend(weekday_col: Column | str) -> Column:
    """1 on Saturday or Sunday (Monday-0 weekday 5 or 6), else 0."""
    return _col(weekday_col).isin(5, 6).cast("int")


def redeemed_within(received: Column | str, consumed: Column | str, horizon_days: int = 15) -> Column:
    """1 if both days are set and the purchase came at most ``horizon_days`` after receipt.

    There is no lower bound: a purchase dated before its receipt counts as redeemed.
    """
    r, c = _col(received), _col(consumed)
    ok = r.isNotNull() & c.isNotNull() & (F.datediff(c, r) <= F.lit(horizon_days))
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))
