"""Metrics of the productivity report.

A metric is an aggregate plus a display label. Its aggregate is written
once over *masked* inputs: the caller passes a function that turns an input
column name into the column to aggregate. Passing the plain column gives
the metric over every row; passing ``when(in_period, col)`` gives it over
one period only, so both periods come out of a single grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Masked = Callable[[str], Column]


def plain(name: str) -> Column:
    """The unmasked input column."""
    return F.col(name)


@dataclass(frozen=True)
class Metric:
    """One reported metric.

    ``build`` receives a function from input column name to column and
    returns the aggregate. ``is_count`` marks whole-number metrics, which
    stay ``bigint`` and are never rounded. ``distinct_of`` names the column
    a distinct-count metric counts; streaming jobs keep those as sets of
    seen values, since a streaming aggregation cannot count distinct.
    """

    name: str
    label: str
    build: Callable[[Masked], Column]
    is_count: bool = False
    distinct_of: str | None = None

    def aggregate(self, value: Masked = plain) -> Column:
        return self.build(value)

    @property
    def prev(self) -> str:
        return f"{self.name}_prev"

    @property
    def movt(self) -> str:
        return f"{self.name}_movt"


def _ratio_of_aggregates(v: Masked) -> Column:
    # Submissions over the mean duration, as the report defines it; a zero
    # mean gives NULL instead of failing the query.
    return F.try_divide(F.sum(v("total_submission_count")),
                        F.avg(v("avg_submission_duration_minutes")))


def _mean_of_row_ratios(v: Masked) -> Column:
    # The mean of each row's rejected share; rows with no submissions give
    # NULL and are skipped by the mean.
    return F.avg(F.try_divide(v("total_rejection_count"), v("total_submission_count")))


# Metric names and display labels of the weekly report, in report order.
PRODUCTIVITY_LABELS = {
    "num_workflows": "Number of workflows",
    "num_agents": "Number of Agents",
    "num_submissions": "Number of Submissions",
    "submission_rate_mins": "Submission rate per minute",
    "avg_first_good_submission_rate": "Rate of first good submission %",
    "avg_rejection_rate": "Rejection rate %",
    "avg_quality_score": "Average quality score",
    "avg_rework_time": "Average rework time",
}


def productivity_metrics() -> list[Metric]:
    """The eight metrics of the weekly productivity report, in report order."""
    lab = PRODUCTIVITY_LABELS
    return [
        Metric("num_workflows", lab["num_workflows"],
               lambda v: F.count_distinct(v("project_id")), is_count=True,
               distinct_of="project_id"),
        Metric("num_agents", lab["num_agents"],
               lambda v: F.count_distinct(v("user_employee_code")), is_count=True,
               distinct_of="user_employee_code"),
        Metric("num_submissions", lab["num_submissions"],
               lambda v: F.sum(v("total_submission_count"))),
        Metric("submission_rate_mins", lab["submission_rate_mins"], _ratio_of_aggregates),
        Metric("avg_first_good_submission_rate", lab["avg_first_good_submission_rate"],
               lambda v: F.avg(v("first_good_submission_percentage"))),
        Metric("avg_rejection_rate", lab["avg_rejection_rate"], _mean_of_row_ratios),
        Metric("avg_quality_score", lab["avg_quality_score"],
               lambda v: F.avg(v("avg_score"))),
        Metric("avg_rework_time", lab["avg_rework_time"],
               lambda v: F.avg(v("avg_rework_submission_duration_minutes"))),
    ]


def measures() -> dict[str, Column]:
    """The row values whose sums and counts make up every metric but the distinct counts."""
    return {
        "submissions": F.col("total_submission_count"),
        "duration": F.col("avg_submission_duration_minutes"),
        "first_good": F.col("first_good_submission_percentage"),
        "rejected": F.try_divide("total_rejection_count", "total_submission_count"),
        "score": F.col("avg_score"),
        "rework": F.col("avg_rework_submission_duration_minutes"),
    }


def metrics_from_totals() -> dict[str, Column]:
    """Those metrics from columns ``<measure>_sum`` and ``<measure>_count`` of any stretch of days."""
    def mean(name: str) -> Column:
        return F.try_divide(f"{name}_sum", f"{name}_count")
    return {
        "num_submissions": F.col("submissions_sum"),
        "submission_rate_mins": F.try_divide("submissions_sum", mean("duration")),
        "avg_first_good_submission_rate": mean("first_good"),
        "avg_rejection_rate": mean("rejected"),
        "avg_quality_score": mean("score"),
        "avg_rework_time": mean("rework"),
    }


def sketched(value: Column) -> Column:
    """A value as a sketch takes it in; sketches pass over empty strings."""
    return F.concat(F.lit("v"), value.cast("string"))


def approximate_counts(metrics: Sequence[Metric], lg_config_k: int = 14) -> list[Metric]:
    """The same metrics with distinct counts estimated by HyperLogLog sketches.

    A sketch aggregates in one shuffle instead of the two an exact distinct
    needs; with ``lg_config_k=14`` the relative standard error is about 0.8%,
    and small counts come out exact because the sketch keeps the values
    themselves until it fills.
    """
    out = []
    for m in metrics:
        if m.distinct_of:
            source = m.distinct_of
            out.append(Metric(
                m.name, m.label,
                lambda v, s=source: F.hll_sketch_estimate(F.hll_sketch_agg(sketched(v(s)), lg_config_k)),
                is_count=True))
        else:
            out.append(m)
    return out


def metric_label_column(metrics: Sequence[Metric], metric_col: str = "metric") -> Column:
    """The display label of ``metric_col``; an unknown metric fails the query."""
    expr = None
    for m in metrics:
        matches = F.col(metric_col) == F.lit(m.name)
        expr = (F.when(matches, F.lit(m.label)) if expr is None
                else expr.when(matches, F.lit(m.label)))
    return expr.otherwise(F.raise_error(
        F.concat(F.lit("unknown metric: "), F.coalesce(F.col(metric_col), F.lit("NULL")))))
