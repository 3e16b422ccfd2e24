"""The week-on-week project report and its variants.

Every function reads the activity table from ``tables_dir`` and returns a
lazy DataFrame. ``as_of`` is the report date (default: the day after the
last delivery date in the table) and ``days`` the period length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.functions.dates import PeriodBounds, period_bounds, to_date
from periodshift.functions.metrics import Metric, approximate_counts, productivity_metrics
from periodshift.operators import counts as count_ops
from periodshift.operators import movers, summary
from periodshift.operators.movement import add_movements, drop_all_missing
from periodshift.operators.payload import build_payload, period_label_columns
from periodshift.schemas import PROJECT_KEYS
from periodshift.session import ensure_checkpoint_dir
from periodshift.sources.tables import latest_report_date, read_activity

AGENT_KEYS = ["user_employee_code"]
WORKFLOW_KEYS = [*PROJECT_KEYS, "project_id"]


def report_bounds(activity: DataFrame, as_of: dt.date | str | None, days: int) -> PeriodBounds:
    """Bounds for ``as_of``, or for the newest complete period when it is None."""
    if as_of is None:
        as_of = latest_report_date(activity) or dt.date.today()
    return period_bounds(as_of, days)


def _inputs(spark: SparkSession, tables_dir: str, as_of, days):
    activity = read_activity(spark, tables_dir)
    return activity, report_bounds(activity, as_of, days)


# Operators over an activity DataFrame; the plan functions below read tables.

def movement_of(activity: DataFrame, bounds: PeriodBounds, keys: Sequence[str] = PROJECT_KEYS,
                metrics: Sequence[Metric] | None = None) -> DataFrame:
    metrics = metrics or productivity_metrics()
    pair = summary.summarise_two_periods(activity, keys, metrics, bounds)
    return add_movements(summary.compare_periods(pair, keys, metrics), metrics, keys)


def detail_of(activity: DataFrame, bounds: PeriodBounds,
              keys: Sequence[str] = PROJECT_KEYS) -> DataFrame:
    metrics = productivity_metrics()
    return movers.metric_detail(movement_of(activity, bounds, keys, metrics), keys, metrics)


def payload_of(activity: DataFrame, bounds: PeriodBounds, movement: DataFrame | None = None,
               headline: DataFrame | None = None) -> DataFrame:
    """The report payload: each metric's top and bottom mover with its label,
    the all-time headline counts and the four period labels. ``headline`` gives
    stored counts; by default all activity is counted."""
    metrics = productivity_metrics()
    if movement is None:
        movement = movement_of(activity, bounds, PROJECT_KEYS, metrics)
    headline = count_ops.headline_counts(activity) if headline is None else headline
    return build_payload(movement, headline, PROJECT_KEYS, metrics, F.lit(bounds.as_of), F.lit(bounds.days))


# Plans: (spark, tables_dir, ...) -> DataFrame.

def headline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time distinct projects, workflows and agents."""
    return count_ops.headline_counts(read_activity(spark, tables_dir))


def current_period_summary(spark: SparkSession, tables_dir: str, as_of=None,
                           days: int = 7) -> DataFrame:
    """The eight metrics per project over the current period."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return summary.summarise_period(activity, PROJECT_KEYS, productivity_metrics(),
                                    b.current_start, b.current_end)


def previous_period_summary(spark: SparkSession, tables_dir: str, as_of=None,
                            days: int = 7) -> DataFrame:
    """The eight metrics per project over the previous period, suffixed ``_prev``."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return summary.summarise_period(activity, PROJECT_KEYS, productivity_metrics(),
                                    b.previous_start, b.previous_end, suffix="_prev")


def period_comparison(spark: SparkSession, tables_dir: str, as_of=None,
                      days: int = 7) -> DataFrame:
    """Each current project beside its previous-period metrics."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    metrics = productivity_metrics()
    pair = summary.summarise_two_periods(activity, PROJECT_KEYS, metrics, b)
    return summary.compare_periods(pair, PROJECT_KEYS, metrics)


def departed_projects(spark: SparkSession, tables_dir: str, as_of=None,
                      days: int = 7) -> DataFrame:
    """Previous-period projects that no current project matches."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    metrics = productivity_metrics()
    pair = summary.summarise_two_periods(activity, PROJECT_KEYS, metrics, b)
    return summary.departed_groups(pair, PROJECT_KEYS, metrics)


def movement_table(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """The report's main table: both periods, rounded movements, ``is_missing``."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return movement_of(activity, b)


def movement_table_present(spark: SparkSession, tables_dir: str, as_of=None,
                           days: int = 7) -> DataFrame:
    """The movement table without rows that have no movement at all."""
    return drop_all_missing(movement_table(spark, tables_dir, as_of, days))


def four_week_movement_table(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The movement table over 28-day periods."""
    return movement_table(spark, tables_dir, as_of, days=28)


def calendar_week_movement_table(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The movement table between the last two whole Monday-to-Sunday weeks that
    ended before ``as_of``, by default the last day with activity."""
    activity = read_activity(spark, tables_dir)
    if as_of is None:
        as_of = (latest_report_date(activity) or dt.date.today()) - dt.timedelta(days=1)
    day = to_date(as_of)
    return movement_of(activity, period_bounds(day - dt.timedelta(days=day.weekday()), 7))


def agent_movement_table(spark: SparkSession, tables_dir: str, as_of=None,
                         days: int = 7) -> DataFrame:
    """The movement table per agent code instead of per project."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return movement_of(activity, b, AGENT_KEYS)


def workflow_movement_table(spark: SparkSession, tables_dir: str, as_of=None,
                            days: int = 7) -> DataFrame:
    """The movement table per workflow within each project."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return movement_of(activity, b, WORKFLOW_KEYS)


def overall_movement(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """One line for all activity: both periods' metrics and their movements."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    metrics = productivity_metrics()
    return add_movements(summary.overall_comparison(activity, metrics, b), metrics, [])


def metric_detail(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Long view: each project's current, previous and movement per metric."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return detail_of(activity, b)


def labelled_metric_detail(spark: SparkSession, tables_dir: str, as_of=None,
                           days: int = 7) -> DataFrame:
    """The long view with each metric's display label."""
    return movers.label_metrics(metric_detail(spark, tables_dir, as_of, days),
                                productivity_metrics())


def metric_candidates(spark: SparkSession, tables_dir: str, as_of=None,
                      days: int = 7) -> DataFrame:
    """Per metric, the projects with a movement to rank."""
    return movers.metric_candidates(metric_detail(spark, tables_dir, as_of, days))


def top_movers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Per metric, the project with the highest and the lowest movement."""
    return movers.top_movers(metric_candidates(spark, tables_dir, as_of, days), PROJECT_KEYS)


def top_movers_top5(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Per metric, the five highest and five lowest movers, ranked."""
    return movers.top_k_movers(metric_candidates(spark, tables_dir, as_of, days), PROJECT_KEYS, 5)


def agent_top_movers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Per metric, the agent with the highest and the lowest movement."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    cands = movers.metric_candidates(detail_of(activity, b, AGENT_KEYS))
    return movers.top_movers(cands, AGENT_KEYS)


def metric_ranks(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Every candidate's rank on its metric, from the top and from the bottom.

    The ranks are counted on a histogram of movements and joined back to
    the candidates; the candidates are checkpointed first so both sides read
    them instead of aggregating the activity twice.
    """
    ensure_checkpoint_dir(spark)
    candidates = metric_candidates(spark, tables_dir, as_of, days).checkpoint(eager=True)
    return movers.metric_ranks(candidates, PROJECT_KEYS)


def movement_distribution(spark: SparkSession, tables_dir: str, as_of=None,
                          days: int = 7) -> DataFrame:
    """Per metric, how many movements rose, fell, held or jumped from zero."""
    return movers.movement_distribution(metric_detail(spark, tables_dir, as_of, days))


def approx_movement_quantiles(spark: SparkSession, tables_dir: str, as_of=None,
                              days: int = 7) -> DataFrame:
    """Quartiles of each metric's finite movements, within 0.01% rank error."""
    return movers.movement_quantiles(metric_candidates(spark, tables_dir, as_of, days))


def report_payload(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """What the weekly summary shows: counts, period labels and top movers."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return payload_of(activity, b)


def approx_period_summary(spark: SparkSession, tables_dir: str, as_of=None,
                          days: int = 7) -> DataFrame:
    """The current-period summary with sketched distinct counts (one shuffle)."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return summary.summarise_period(activity, PROJECT_KEYS,
                                    approximate_counts(productivity_metrics()),
                                    b.current_start, b.current_end)


def workflow_top_movers(spark: SparkSession, tables_dir: str, as_of=None,
                        days: int = 7) -> DataFrame:
    """Per metric, the workflow with the highest and the lowest movement."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    cands = movers.metric_candidates(detail_of(activity, b, WORKFLOW_KEYS))
    return movers.top_movers(cands, WORKFLOW_KEYS)


def scan_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table under its declared 12-column schema."""
    return read_activity(spark, tables_dir)


def filter_current_period(spark: SparkSession, tables_dir: str, as_of=None,
                          days: int = 7) -> DataFrame:
    """The activity rows of the current period, every copy kept."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return activity.where(F.col("delivery_date").between(F.lit(b.current_start),
                                                         F.lit(b.current_end)))


def filter_previous_period(spark: SparkSession, tables_dir: str, as_of=None,
                           days: int = 7) -> DataFrame:
    """The activity rows of the previous period, every copy kept."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    return activity.where(F.col("delivery_date").between(F.lit(b.previous_start),
                                                         F.lit(b.previous_end)))


def period_bounds_report(spark: SparkSession, tables_dir: str, as_of=None,
                         days: int = 7) -> DataFrame:
    """One row: the report date, the four period boundaries, their report
    labels and the folder stamp of the report date."""
    activity, b = _inputs(spark, tables_dir, as_of, days)
    as_of_col = F.lit(b.as_of)
    days_col = F.lit(b.days)
    return spark.range(1).select(
        as_of_col.alias("as_of"), days_col.cast("int").alias("days"),
        F.lit(b.current_start).alias("current_start"), F.lit(b.current_end).alias("current_end"),
        F.lit(b.previous_start).alias("previous_start"),
        F.lit(b.previous_end).alias("previous_end"),
        *period_label_columns(as_of_col, days_col),
        F.date_format(as_of_col, "yyyy_MM_dd").alias("stamp"))
