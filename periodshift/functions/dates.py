"""Report periods.

With report date ``as_of`` and period length ``days``, the current period is
``[as_of - days, as_of - 1]`` and the previous one
``[as_of - 2*days, as_of - days - 1]``, both inclusive. The report date
itself is never included, and periods are not aligned to calendar weeks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "dd MMM yyyy"   # e.g. 22 Dec 2025
FOLDER_STAMP = "%Y_%m_%d"      # e.g. 2025_12_29


def to_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class PeriodBounds:
    as_of: dt.date
    days: int = 7

    def __post_init__(self):
        if self.days <= 0:
            raise ValueError(f"period length must be positive, got {self.days}")

    @property
    def current_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days)

    @property
    def current_end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def previous_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=2 * self.days)

    @property
    def previous_end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days + 1)

    def label_columns(self) -> list[Column]:
        """The four period boundaries formatted for the report."""
        def label(d: dt.date) -> Column:
            return F.date_format(F.lit(d), LABEL_FORMAT)
        return [label(self.current_start).alias("start_current_week"),
                label(self.current_end).alias("end_current_week"),
                label(self.previous_start).alias("start_previous_week"),
                label(self.previous_end).alias("end_previous_week")]

    def stamp(self) -> str:
        return self.as_of.strftime(FOLDER_STAMP)


def period_bounds(as_of: dt.date | str, days: int = 7) -> PeriodBounds:
    return PeriodBounds(to_date(as_of), int(days))
