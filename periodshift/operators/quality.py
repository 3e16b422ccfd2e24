"""Checks on the activity table as loaded: copies, reloads, late rows,
renamed projects, and per-row validation rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodshift.functions.change import utc_date
from periodshift.schemas import ACTIVITY_COLUMNS

CONTENT_COLUMNS = [c for c in ACTIVITY_COLUMNS if c != "loaded_at"]


def duplicate_rows(activity: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column (NULL equals NULL).

    A plain grouping on all columns: partial counts combine map-side, so a
    copy-heavy key costs one row per task in the shuffle.
    """
    return (activity.groupBy(*ACTIVITY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def reloaded_rows(activity: DataFrame) -> DataFrame:
    """Row contents seen under two or more distinct load times."""
    return (activity.groupBy(*CONTENT_COLUMNS)
            .agg(F.count_distinct("loaded_at").alias("loads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("loads") >= 2))


def days_late(activity_loaded_at: Column, delivery_date: Column) -> Column:
    """Whole days from the delivery date to the UTC date of loading."""
    return F.datediff(utc_date(activity_loaded_at), delivery_date)


def late_rows(activity: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Rows that landed more than ``lateness_days`` after their delivery date.

    A row-wise filter: no shuffle, and copies are each kept.
    """
    late = days_late(F.col("loaded_at"), F.col("delivery_date"))
    return (activity.select(*ACTIVITY_COLUMNS, late.cast("int").alias("days_late"))
            .where(F.col("delivery_date").isNotNull()
                   & (F.col("days_late") > F.lit(lateness_days))))


def renamed_projects(activity: DataFrame) -> DataFrame:
    """(id, name) pairs of project ids seen under two or more names.

    The pairs are aggregated first, so the per-id window only orders the
    distinct names of one id.
    """
    pairs = (activity
             .where(F.col("project_group_id").isNotNull() & F.col("project_group_name").isNotNull())
             .groupBy("project_group_id", "project_group_name")
             .agg(F.min("delivery_date").alias("first_date"),
                  F.max("delivery_date").alias("last_date"),
                  F.count(F.lit(1)).alias("rows")))
    names = F.count(F.lit(1)).over(Window.partitionBy("project_group_id"))
    return (pairs.withColumn("_names", names).where(F.col("_names") >= 2)
            .select("project_group_id", "project_group_name", "first_date", "last_date", "rows"))


# Validation rules of a loaded activity row: name and the condition that breaks it.
def validation_rules() -> list[tuple[str, Column]]:
    sub, rej = F.col("total_submission_count"), F.col("total_rejection_count")

    def below_zero(*names: str) -> Column:
        cond = F.lit(False)
        for n in names:
            cond = cond | F.coalesce(F.col(n) < 0, F.lit(False))
        return cond

    def outside(name: str, low: float, high: float) -> Column:
        c = F.col(name)
        return F.coalesce((c < low) | (c > high), F.lit(False))

    return [
        ("null_project", F.col("project_group_id").isNull()),
        ("null_date", F.col("delivery_date").isNull()),
        ("negative_value", below_zero("total_submission_count", "total_rejection_count",
                                      "avg_submission_duration_minutes",
                                      "avg_rework_submission_duration_minutes")),
        ("rejections_over_submissions", F.coalesce(rej > sub, F.lit(False))),
        ("percentage_out_of_range", outside("first_good_submission_percentage", 0, 100)),
        ("score_out_of_range", outside("avg_score", 0, 100)),
    ]


def flag_rule_breaks(activity: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the rules a row breaks (empty if none)."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in validation_rules()])
    return activity.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull()))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule, plus 'valid' for rows breaking none.

    One global aggregate; the per-rule columns are turned into rows after.
    """
    rules = [name for name, _ in validation_rules()]
    counts = flagged.agg(
        *[F.sum(F.array_contains("broken_rules", r).cast("int")).cast("bigint").alias(r)
          for r in rules],
        F.sum((F.size("broken_rules") == 0).cast("int")).cast("bigint").alias("valid"))
    counts = counts.select(*[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                             for c in [*rules, "valid"]])
    return counts.unpivot([], [*rules, "valid"], "rule", "rows")
