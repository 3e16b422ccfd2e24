"""Data-quality reports on the activity table, the address list and the
scheduler triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.operators import counts as count_ops
from periodshift.operators import quality, recipients, triggers
from periodshift.session import work_dir
from periodshift.sources.tables import read_activity, read_recipients, read_triggers


def duplicate_activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than once with identical content, with their copy count."""
    return quality.duplicate_rows(read_activity(spark, tables_dir))


def reloaded_activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row contents loaded at two or more different times."""
    return quality.reloaded_rows(read_activity(spark, tables_dir))


def late_activity_rows(spark: SparkSession, tables_dir: str, lateness_days: int = 3) -> DataFrame:
    """Rows that landed more than ``lateness_days`` after their delivery date."""
    return quality.late_rows(read_activity(spark, tables_dir), lateness_days)


def renamed_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project ids seen under more than one name, per (id, name)."""
    return quality.renamed_projects(read_activity(spark, tables_dir))


def weekly_headline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct projects, workflows and agents per Monday-to-Sunday week."""
    return count_ops.weekly_headline_counts(read_activity(spark, tables_dir))


def daily_project_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and project: rows, submissions, rejections, workflows and agents."""
    return count_ops.daily_project_activity(read_activity(spark, tables_dir))


def approx_headline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time headline counts estimated with sketches."""
    return count_ops.approx_headline_counts(read_activity(spark, tables_dir))


def approx_weekly_headline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly headline counts estimated with sketches."""
    return count_ops.approx_weekly_headline_counts(read_activity(spark, tables_dir))


def recipient_email_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipient address flagged valid or invalid."""
    return recipients.check_addresses(read_recipients(spark, tables_dir))


def delivery_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses of active recipients, each 'to' or 'cc'."""
    return recipients.delivery_list(read_recipients(spark, tables_dir))


def trigger_validation(spark: SparkSession, tables_dir: str,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Each scheduler trigger resolved to a report date and period, with its status.

    Invalid ones are also written to ``quarantine_dir``, by default a new folder."""
    resolved = triggers.resolve_triggers(read_triggers(spark, tables_dir))
    folder = quarantine_dir or work_dir(spark, "quarantined-triggers")
    resolved.where(F.col("status") == "invalid_period").write.mode("append").parquet(folder)
    return resolved
