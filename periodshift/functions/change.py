"""Relative change, report rounding and calendar helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_double() -> Column:
    return F.lit(None).cast("double")


def relative_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous`` with IEEE results for a zero base.

    A zero previous value gives ``signum(current) * Infinity``: +Infinity or
    -Infinity by the sign of the current value, and NaN (0 times infinity)
    when both are zero. Every NaN - that one, ``inf - inf``, or a NaN input -
    then becomes NULL, so a movement is a number, an infinity or missing.
    ANSI division never sees a zero divisor here.
    """
    cur = current.cast("double")
    prev = previous.cast("double")
    change = (F.when(prev == 0, F.signum(cur) * F.lit(float("inf")))
              .otherwise(F.try_divide(cur - prev, prev)))
    return F.nanvl(change, _null_double())


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places, halves to even, on ``value * 10**decimals``.

    ``rint`` rounds the scaled value half to even, as array rounding in
    NumPy does; Spark's ``round`` (half up on the decimal value) and
    ``bround`` differ from it on values such as 0.125 or 1.005. Adding 0.0
    turns -0.0 into 0.0. Infinities and NULL pass through.
    """
    scale = float(10 ** decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    # dayofweek: 1 = Sunday ... 7 = Saturday, so Monday maps to 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))
