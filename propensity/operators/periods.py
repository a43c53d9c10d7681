"""Date windows of a period: history, gap and label, all half-open.

A period is a frozen set of three windows.  Features come from the label
window only; history and gap windows are offered for analysis.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_DAYS = 60
GAP_DAYS = 15
LABEL_DAYS = 31


@dataclass(frozen=True)
class Period:
    name: str
    history_start: dt.date
    gap_start: dt.date
    label_start: dt.date | None  # None: the whole scoring log is the label window
    history_days: int = HISTORY_DAYS
    gap_days: int = GAP_DAYS
    label_days: int = LABEL_DAYS

    def label_end(self) -> dt.date | None:
        return None if self.label_start is None else self.label_start + dt.timedelta(days=self.label_days)


TRAIN = Period("train", dt.date(2016, 3, 2), dt.date(2016, 5, 1), dt.date(2016, 5, 16))
VALIDATE = Period("validate", dt.date(2016, 1, 16), dt.date(2016, 3, 16), dt.date(2016, 3, 31))
SCORE = Period("score", dt.date(2016, 4, 17), dt.date(2016, 6, 16), None)
PERIODS = {p.name: p for p in (TRAIN, VALIDATE, SCORE)}


def day_in_range(day: Column | str, start: dt.date, days: int) -> Column:
    """``start <= day < start + days``; a null day is in no range."""
    d = F.col(day) if isinstance(day, str) else day
    return (d >= F.lit(start)) & (d < F.lit(start + dt.timedelta(days=days)))


def window_label(rows: DataFrame, start: dt.date = TRAIN.label_start, days: int = LABEL_DAYS) -> DataFrame:
    """Rows received in ``[start, start + days)``."""
    return rows.where(day_in_range("received_on", start, days))


def window_history(rows: DataFrame, start: dt.date = TRAIN.history_start, days: int = HISTORY_DAYS) -> DataFrame:
    """Rows received in ``[start, start + days)``."""
    return rows.where(day_in_range("received_on", start, days))


def window_gap(rows: DataFrame, start: dt.date = TRAIN.gap_start, days: int = GAP_DAYS) -> DataFrame:
    """Rows purchased (consumed) in ``[start, start + days)``, plain purchases included."""
    return rows.where(day_in_range("consumed_on", start, days))


def day_text(day: dt.date) -> str:
    return day.strftime("%Y%m%d")
