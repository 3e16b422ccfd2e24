"""Sketch counts, quantiles and the forecast against exact computations."""

import math

import numpy as np
from pyspark.sql import functions as F
from periodshift.plans import checks, weekly
from periodshift.plans.weekly import report_bounds


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_sketched_headline_counts(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        est = checks.approx_headline_counts(spark, folder).first()
        exact = weekly.headline_counts(spark, folder).first()
        for name in exact.asDict():
            assert _within(est[name], exact[name]), (folder, name, est[name], exact[name])


def test_sketched_weekly_counts(spark, sf001):
    est = {r["week_start"]: r for r in checks.approx_weekly_headline_counts(spark, sf001).collect()}
    exact = {r["week_start"]: r for r in checks.weekly_headline_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for week, row in exact.items():
        for name in ("num_projects", "num_workflows", "num_agents"):
            assert _within(est[week][name], row[name])


def test_sketched_period_summary(spark, sf001):
    est = {(r[0], r[1]): r for r in weekly.approx_period_summary(spark, sf001).collect()}
    exact = {(r[0], r[1]): r for r in weekly.current_period_summary(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, row in exact.items():
        for name in ("num_workflows", "num_agents"):
            assert abs(est[k][name] - row[name]) <= max(1, 0.05 * row[name])
        assert est[k]["num_submissions"] == row["num_submissions"]


def test_quantiles_within_rank_error(spark, sf001):
    cands = weekly.metric_candidates(spark, sf001).where(F.abs("movt") != float("inf"))
    values = {}
    for r in cands.collect():
        values.setdefault(r["metric"], []).append(r["movt"])
    for r in weekly.approx_movement_quantiles(spark, sf001).collect():
        xs = sorted(values[r["metric"]])
        n = len(xs)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            low, high = sum(1 for x in xs if x < q) + 1, sum(1 for x in xs if x <= q)
            assert ranks and low - 0.01 * n <= target <= high + 0.01 * n
