"""Distinct entity counts and daily activity totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodshift.functions.change import week_start
from periodshift.functions.metrics import sketched

# Entities of the headline counts: output column and the column counted.
HEADLINE_ENTITIES = [("num_projects", "project_group_id"),
                     ("num_workflows", "project_id"),
                     ("num_agents", "user_employee_code")]


def headline_counts(activity: DataFrame) -> DataFrame:
    """Exact distinct projects, workflows and agents over every row.

    Spark expands each row once per counted column, removes duplicates
    map-side and shuffles on (column, value), so the work spreads over the
    distinct values; only one partial count per task reaches the final step.
    """
    return activity.agg(*[F.count_distinct(c).alias(n) for n, c in HEADLINE_ENTITIES])


def weekly_headline_counts(activity: DataFrame, date_col: str = "delivery_date") -> DataFrame:
    """Headline counts per Monday-to-Sunday week of the delivery date."""
    return (activity.where(F.col(date_col).isNotNull())
            .groupBy(week_start(F.col(date_col)).alias("week_start"))
            .agg(*[F.count_distinct(c).alias(n) for n, c in HEADLINE_ENTITIES]))


def _sketch_count(column: str, lg_config_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketched(F.col(column)), lg_config_k))


def approx_headline_counts(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Headline counts estimated with HyperLogLog sketches: one pass, one
    small shuffle of sketches, about 0.8% standard error at the default size."""
    return activity.agg(*[_sketch_count(c, lg_config_k).alias(n) for n, c in HEADLINE_ENTITIES])


def approx_weekly_headline_counts(activity: DataFrame, lg_config_k: int = 14,
                                  date_col: str = "delivery_date") -> DataFrame:
    return (activity.where(F.col(date_col).isNotNull())
            .groupBy(week_start(F.col(date_col)).alias("week_start"))
            .agg(*[_sketch_count(c, lg_config_k).alias(n) for n, c in HEADLINE_ENTITIES]))


def daily_project_activity(activity: DataFrame) -> DataFrame:
    """Per day and project: rows, submissions, rejections, workflows, agents."""
    return (activity
            .where(F.col("delivery_date").isNotNull() & F.col("project_group_id").isNotNull())
            .groupBy("delivery_date", "project_group_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("total_submission_count").alias("submissions"),
                 F.sum("total_rejection_count").alias("rejections"),
                 F.count_distinct("project_id").alias("workflows"),
                 F.count_distinct("user_employee_code").alias("agents")))


def daily_parts(activity: DataFrame) -> DataFrame:
    """What the daily totals are made of: per day and project one row of sums, and
    each distinct workflow and agent once. ``totals_of_parts`` puts together the
    parts of several pieces of the activity, so no piece has to be read again."""
    def part(entity, value, rows, submissions, rejections):
        return F.struct(F.lit(entity).alias("entity"), value.cast("string").alias("value"), rows.cast("bigint").alias("rows"),
                        submissions.cast("double").alias("submissions"), rejections.cast("double").alias("rejections"))
    none = F.lit(None)
    parts = F.array(part("sums", none, F.lit(1), F.col("total_submission_count"), F.col("total_rejection_count")),
                    part("workflow", F.col("project_id"), none, none, none),
                    part("agent", F.col("user_employee_code"), none, none, none))
    return _merged(activity
                   .where(F.col("delivery_date").isNotNull() & F.col("project_group_id").isNotNull())
                   .select("delivery_date", "project_group_id", F.inline(parts))
                   .where((F.col("entity") == "sums") | F.col("value").isNotNull()))


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("rows", "submissions", "rejections")]


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("delivery_date", "project_group_id", "entity", "value").agg(*_sums())


def totals_of_parts(parts: DataFrame) -> DataFrame:
    """The rows of ``daily_project_activity`` from the parts of all its activity."""
    return _merged(parts).groupBy("delivery_date", "project_group_id").agg(
        *_sums(), F.count_if(F.col("entity") == "workflow").alias("workflows"),
        F.count_if(F.col("entity") == "agent").alias("agents"))
