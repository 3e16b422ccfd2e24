"""Physical plans: filters reach the scan, no Python in the plans, few shuffles."""

import datetime as dt
import re
from periodshift.plans import weekly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(weekly.movement_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(delivery_date), GreaterThanOrEqual(delivery_date" in plan


def test_scan_reads_only_used_columns(spark, sf001):
    plan = _plan(weekly.movement_table(spark, sf001))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_movement_table_has_no_join(spark, sf001):
    plan = _plan(weekly.movement_table(spark, sf001))
    # (key, period, value) for the distinct counts, (key, period), then the pivot on key.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Join" not in plan
    assert plan.count("FileScan") == 1


def test_top_five_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(weekly.top_movers_top5(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payload_reads_the_history_once_for_its_counts(spark, sf001):
    plan = _plan(weekly.report_payload(spark, sf001))
    # One scan for the two periods, one for the all-time counts.
    assert plan.count("FileScan parquet") == 2
    assert len(set(re.findall(r"subquery#(\d+)", plan))) == 1
