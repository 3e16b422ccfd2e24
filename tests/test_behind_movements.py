"""What stands behind a movement: its drivers, its noise, and clean input. Rows are made up for the tests."""

import datetime as dt
import itertools

import numpy as np
import pytest

from periodshift.functions.dates import period_bounds
from periodshift.plans.confidence import movement_intervals, poisson_weights
from periodshift.schemas import ACTIVITY_SCHEMA

BOUNDS = period_bounds("2024-02-05")


def test_weights_are_poisson_numbers():
    weights = poisson_weights(np.arange(-3000, 3000), 100)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.02
    assert abs((weights == 0).mean() - np.exp(-1)) < 0.005
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.05


def test_intervals_hold_the_true_movement_at_the_stated_rate(spark):
    random = np.random.default_rng(5)
    rows = []
    for project in range(300):      # the true movement of every project is one half
        for start, mean in ((BOUNDS.previous_start, 10), (BOUNDS.current_start, 15)):
            for i in range(40):
                rows.append((project, "p", i, "u", start + dt.timedelta(days=i % 7), float(random.poisson(mean)), 0.0, 1.0,
                             float(random.normal(mean, 3)), None, 0.0, dt.datetime(2024, 2, 6)))
    table = spark.createDataFrame(rows + rows[:1], ACTIVITY_SCHEMA)
    found = movement_intervals(table, BOUNDS).where("metric = 'avg_first_good_submission_rate'").collect()
    held = sum(r.low <= 0.5 <= r.high for r in found) / len(found)
    assert len(found) == 300 and 0.84 <= held <= 0.95
    again = movement_intervals(table.repartition(7), BOUNDS).where("metric = 'avg_first_good_submission_rate'").collect()
    assert {r.project_group_id: pytest.approx((r.low, r.high)) for r in found} == {r.project_group_id: (r.low, r.high) for r in again}
