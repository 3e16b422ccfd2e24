"""Input tables read under their declared schemas.

Each table is a Parquet file or folder named after the table inside one
input folder. Reading under a declared schema means a column that changes
type in the files fails the read instead of silently changing a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodshift.functions.change import utc_date
from periodshift.schemas import ACTIVITY_SCHEMA, RECIPIENT_SCHEMA, TRIGGER_SCHEMA

ACTIVITY_TABLE = "agent_productivity"
RECIPIENT_TABLE = "report_recipients"
TRIGGER_TABLE = "report_triggers"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity fact table: one row per agent, workflow and day, as loaded."""
    return read_table(spark, table_path(tables_dir, ACTIVITY_TABLE), ACTIVITY_SCHEMA)


def read_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, RECIPIENT_TABLE), RECIPIENT_SCHEMA)


def read_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, TRIGGER_TABLE), TRIGGER_SCHEMA)


def latest_report_date(activity: DataFrame, date_col: str = "delivery_date") -> dt.date | None:
    """The day after the last delivery date: the report date that covers the
    newest complete period. Days that lie after their row was loaded are typing
    errors and do not count. Reads two columns; pass an explicit report date to
    skip it."""
    loaded = activity.where(F.col(date_col) <= utc_date(F.col("loaded_at")))
    last = loaded.agg(F.max(date_col).alias("last")).first()["last"]
    return None if last is None else last + dt.timedelta(days=1)
