"""Movements: each metric's relative change between the two periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from periodshift.functions.change import relative_change, round_half_even
from periodshift.functions.metrics import Metric

IS_MISSING = "is_missing"


def add_movements(comparison: DataFrame, metrics: Sequence[Metric],
                  leading: Sequence[str], decimals: int = 2) -> DataFrame:
    """Add ``X_movt`` per metric, round, and flag rows with no movement.

    Movements come from the unrounded values. Then every floating column
    of the metrics - values, ``_prev`` values and movements - is rounded
    half to even; whole-number metrics are left alone, as are the leading
    key columns. ``is_missing`` is true when all movements are NULL.
    Column order: ``leading``, each metric and its ``_prev``, the
    movements, ``is_missing``.
    """
    def value(name: str, is_count: bool):
        return F.col(name) if is_count else round_half_even(F.col(name), decimals).alias(name)

    cols = list(leading)
    for m in metrics:
        cols += [value(m.name, m.is_count), value(m.prev, m.is_count)]
    movts = [round_half_even(relative_change(F.col(m.name), F.col(m.prev)), decimals).alias(m.movt)
             for m in metrics]
    with_movts = comparison.select(*cols, *movts)
    return with_movts.withColumn(
        IS_MISSING, F.coalesce(*[F.col(m.movt) for m in metrics]).isNull())


def drop_all_missing(movement: DataFrame) -> DataFrame:
    """Rows with at least one movement; a single one keeps a row."""
    return movement.where(~F.col(IS_MISSING))


def movement_schema(key_fields: Sequence[StructField], metrics: Sequence[Metric]) -> StructType:
    """Schema of a movement table with the given leading key fields."""
    fields = list(key_fields)
    for m in metrics:
        kind = LongType() if m.is_count else DoubleType()
        fields += [StructField(m.name, kind), StructField(m.prev, kind)]
    fields += [StructField(m.movt, DoubleType()) for m in metrics]
    fields.append(StructField(IS_MISSING, BooleanType()))
    return StructType(fields)
