"""Properties of the rounding, the relative change and the movement table."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from periodshift.functions.change import relative_change, round_half_even
from periodshift.plans.weekly import movement_of, report_bounds
from periodshift.sources.tables import read_activity


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=200))
def test_rounding_equals_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["r"] for r in df.select(round_half_even(F.col("v")).alias("r")).collect()]
    want = np.round(np.array(values), 2) + 0.0
    assert got == list(want)


def test_rounding_on_a_grid_and_negative_zero(spark):
    values = [i / 1000 for i in range(-20000, 20001)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["r"] for r in df.select(round_half_even(F.col("v")).alias("r")).collect()]
    want = np.round(np.array(values), 2) + 0.0
    assert got == list(want)
    assert all(math.copysign(1.0, g) > 0 for g in got if g == 0)


def test_relative_change_cases(spark):
    cases = [(3.0, 2.0, 0.5), (2.0, 0.0, math.inf), (-2.0, 0.0, -math.inf), (0.0, 0.0, None),
             (0.0, 4.0, -1.0), (None, 1.0, None), (1.0, None, None),
             (math.inf, math.inf, None), (math.nan, 1.0, None), (1.0, math.nan, None)]
    df = spark.createDataFrame([(c, p) for c, p, _ in cases], "c double, p double")
    got = [r["m"] for r in df.select(relative_change(F.col("c"), F.col("p")).alias("m")).collect()]
    for (c, p, want), g in zip(cases, got):
        assert g == want, (c, p, g)


def test_movement_does_not_depend_on_row_order_or_partitions(spark, sf001):
    activity = read_activity(spark, sf001)
    bounds = report_bounds(activity, None, 7)
    base = sorted(movement_of(activity, bounds).collect(), key=repr)
    shuffled = activity.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    again = sorted(movement_of(shuffled, bounds).collect(), key=repr)
    assert len(base) == len(again)
    for a, b in zip(base, again):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= 0.0100001
            else:
                assert x == y
