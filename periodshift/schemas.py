"""Declared schemas of the inputs.

Reading under a declared schema keeps a report independent of what a file
happens to infer, and lets the Parquet reader prune to the columns a query
uses.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

ACTIVITY_SCHEMA = StructType([
    StructField("project_group_id", LongType()),
    StructField("project_group_name", StringType()),
    StructField("project_id", LongType()),
    StructField("user_employee_code", StringType()),
    StructField("delivery_date", DateType()),
    StructField("total_submission_count", DoubleType()),
    StructField("total_rejection_count", DoubleType()),
    StructField("avg_submission_duration_minutes", DoubleType()),
    StructField("first_good_submission_percentage", DoubleType()),
    StructField("avg_score", DoubleType()),
    StructField("avg_rework_submission_duration_minutes", DoubleType()),
    StructField("loaded_at", TimestampType()),
])

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

RECIPIENT_SCHEMA = StructType([
    StructField("recipient_id", LongType()),
    StructField("email", StringType()),
    StructField("display_name", StringType()),
    StructField("kind", StringType()),
    StructField("active", BooleanType()),
    StructField("added_at", TimestampType()),
])

TRIGGER_SCHEMA = StructType([
    StructField("trigger_id", LongType()),
    StructField("fired_at", TimestampType()),
    StructField("as_of", DateType()),
    StructField("period_days", IntegerType()),
    StructField("attempt", IntegerType()),
    StructField("source", StringType()),
])

# The grouping of the weekly report: one row per project id and name.
PROJECT_KEYS = ["project_group_id", "project_group_name"]

PROJECT_KEY_FIELDS = [StructField("project_group_id", LongType()),
                      StructField("project_group_name", StringType())]

DETAIL_SCHEMA = StructType([
    *PROJECT_KEY_FIELDS,
    StructField("metric", StringType()),
    StructField("current_week_value", DoubleType()),
    StructField("previous_week_value", DoubleType()),
    StructField("movt", DoubleType()),
])
