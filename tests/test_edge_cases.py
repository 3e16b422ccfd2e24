"""Hand-built activity rows with known movements and winners."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from periodshift.functions.dates import period_bounds
from periodshift.functions.metrics import productivity_metrics
from periodshift.operators import movers
from periodshift.plans.weekly import movement_of
from periodshift.schemas import ACTIVITY_SCHEMA, PROJECT_KEYS

# Activity rows made up for the test: project, name, workflow, agent, day,
# submissions, rejections, duration, first-good %, score, rework. A blank is NULL. The report date is 2024-01-29:
# current period 22-28 January, previous 15-21 January.
ROWS = """
1,alpha,10,a,2024-01-22,8,2,2,50,90,1
1,alpha,11,b,2024-01-28,2,0,3,100,,0
1,alpha,10,a,2024-01-21,4,1,4,50,80,0
1,alpha,10,a,2024-01-15,4,1,4,50,80,0
1,alpha,12,c,2024-01-29,99,9,9,9,9,9
1,alpha,13,d,2024-01-14,99,9,9,9,9,9
2,beta,20,e,2024-01-23,4,0,1,100,70,0
3,gamma,30,e,2024-01-16,4,0,1,100,70,0
4,delta,40,,2024-01-24,2,0,1,100,,0
4,delta,40,,2024-01-17,4,0,1,100,,0
5,new name,50,f,2024-01-24,4,0,1,100,70,0
5,old name,50,f,2024-01-17,4,0,1,100,70,0
6,,60,g,2024-01-24,4,0,1,100,70,0
6,,60,g,2024-01-17,4,0,1,100,70,0
7,eta,70,h,2024-01-25,2,1,1,100,,0
7,eta,70,h,2024-01-26,0,0,1,100,,0
7,eta,70,h,2024-01-18,4,1,1,100,,0
"""

INF = math.inf
NONE8 = [None] * 8
EXPECTED = {
    1: ([1, 1, 0.25, 1, 0.5, -0.5, 0.12, INF], False),
    2: (NONE8, True),
    4: ([0, None, -0.5, -0.5, 0, None, None, None], False),
    5: (NONE8, True),
    6: (NONE8, True),
    7: ([0, 0, -0.5, -0.5, 0, 1, None, None], False),
}
# (max, min) winning project per metric, in report order.
WINNERS = [(1, 4), (1, 7), (1, 4), (1, 4), (1, 4), (7, 1), (1, 1), (1, 1)]


def _value(text, kind):
    if text == "":
        return None
    if kind == "long":
        return int(text)
    if kind == "double":
        return float(text)
    if kind == "date":
        return dt.date.fromisoformat(text)
    return text


@pytest.fixture(scope="module")
def activity(spark):
    kinds = ["long", "str", "long", "str", "date"] + ["double"] * 6
    loaded = dt.datetime(2024, 2, 1, 12, 0)
    rows = []
    for line in ROWS.strip().splitlines():
        parts = line.split(",")
        rows.append(tuple(_value(p, k) for p, k in zip(parts, kinds)) + (loaded,))
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


@pytest.fixture(scope="module")
def movement(activity):
    return movement_of(activity, period_bounds("2024-01-29", 7))


def test_movements_per_project(movement):
    metrics = productivity_metrics()
    rows = {r["project_group_id"]: r for r in movement.collect()}
    assert sorted(rows) == sorted(EXPECTED)  # project 3 is only in the previous week
    for pid, (movts, missing) in EXPECTED.items():
        row = rows[pid]
        assert row["is_missing"] is missing, pid
        for m, want in zip(metrics, movts):
            got = row[m.movt]
            if want is None:
                assert got is None, (pid, m.name, got)
            else:
                assert got == pytest.approx(want), (pid, m.name, got)


def test_new_projects_have_null_previous_counts(movement):
    row = movement.where(F.col("project_group_id") == 2).first()
    assert row["num_workflows_prev"] is None and row["num_agents_prev"] is None


def test_null_name_never_matches(movement):
    row = movement.where(F.col("project_group_id") == 6).first()
    assert row["project_group_name"] is None and row["is_missing"]


def test_top_movers(movement):
    metrics = productivity_metrics()
    detail = movers.metric_detail(movement, PROJECT_KEYS, metrics)
    top = {r["metric"]: r for r in movers.top_movers(movers.metric_candidates(detail),
                                                     PROJECT_KEYS).collect()}
    for m, (hi, lo) in zip(metrics, WINNERS):
        assert top[m.name]["data_max"]["project_group_id"] == hi, m.name
        assert top[m.name]["data_min"]["project_group_id"] == lo, m.name


def test_every_candidate_between_min_and_max(movement):
    metrics = productivity_metrics()
    cands = movers.metric_candidates(movers.metric_detail(movement, PROJECT_KEYS, metrics))
    top = {r["metric"]: r for r in movers.top_movers(cands, PROJECT_KEYS).collect()}
    for r in cands.collect():
        t = top[r["metric"]]
        assert t["data_min"]["movt"] <= r["movt"] <= t["data_max"]["movt"]


def test_metric_without_candidates_has_no_mover_row(spark, activity):
    only_new = activity.where(F.col("project_group_id") == 2)
    movement = movement_of(only_new, period_bounds("2024-01-29", 7))
    detail = movers.metric_detail(movement, PROJECT_KEYS, productivity_metrics())
    assert detail.count() == 8
    assert movers.top_movers(movers.metric_candidates(detail), PROJECT_KEYS).count() == 0


def test_empty_activity_gives_empty_movement(spark, activity):
    movement = movement_of(activity.limit(0), period_bounds("2024-01-29", 7))
    assert movement.count() == 0


def test_negative_current_over_zero_base_is_minus_infinity(spark):
    loaded = dt.datetime(2024, 2, 1)
    rows = [(9, "neg", 90, "z", dt.date(2024, 1, 23), -2.0, 0.0, 1.0, 50.0, None, 0.0, loaded),
            (9, "neg", 90, "z", dt.date(2024, 1, 16), 0.0, 0.0, 1.0, 50.0, None, 0.0, loaded)]
    movement = movement_of(spark.createDataFrame(rows, ACTIVITY_SCHEMA),
                           period_bounds("2024-01-29", 7))
    assert movement.first()["num_submissions_movt"] == -INF


def test_overall_movement_with_an_empty_previous_period(spark, activity):
    from periodshift.operators.summary import overall_comparison
    from periodshift.operators.movement import add_movements
    metrics = productivity_metrics()
    # The previous period of 2024-01-22 (8-14 January) holds only one row: drop it.
    only_later = activity.where(F.col("delivery_date") >= "2024-01-15")
    row = add_movements(overall_comparison(only_later, metrics, period_bounds("2024-01-22", 7)),
                        metrics, []).collect()
    assert len(row) == 1
    assert row[0]["num_workflows_prev"] == 0 and row[0]["num_agents_prev"] == 0
    assert row[0]["num_submissions_prev"] is None
    assert row[0]["num_workflows_movt"] == INF
    empty = add_movements(overall_comparison(activity, metrics, period_bounds("2023-01-01", 7)),
                          metrics, []).collect()
    assert len(empty) == 1 and empty[0]["num_workflows"] == 0 and empty[0]["is_missing"]


def test_unknown_metric_has_no_label_but_an_error(spark):
    from periodshift.operators.movers import label_metrics
    detail = spark.createDataFrame([("num_agents",), ("made_up_metric",)], "metric string")
    labelled = label_metrics(detail, productivity_metrics())
    with pytest.raises(Exception, match="unknown metric"):
        labelled.collect()
    good = label_metrics(detail.where("metric = 'num_agents'"), productivity_metrics()).first()
    assert good["label"] == "Number of Agents"
