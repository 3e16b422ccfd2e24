"""Loading raw activity: validate every row, keep the valid ones, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from periodshift.operators.quality import flag_rule_breaks, validation_rules
from periodshift.schemas import ACTIVITY_COLUMNS
from periodshift.session import work_dir
from periodshift.sources.tables import read_activity


def load_validated(spark: SparkSession, activity: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows and quarantined rows in one pass; return rows per rule.

    Both tables come from one write partitioned by status and delivery
    date: ``<out_dir>/status=valid`` is the clean table, partitioned by
    ``delivery_date``, and ``<out_dir>/status=quarantined`` holds the other
    rows with the rules they break. The per-rule counts are observed during
    that same write, so the input is read once. Repeated rows are kept.

    Before writing, the rows are rebalanced on (status, delivery_date):
    adaptive execution splits a crowded day over several tasks and merges
    quiet ones, so each folder gets a few files of the advisory size instead
    of one small file from every input task.
    """
    rules = [name for name, _ in validation_rules()]
    flagged = flag_rule_breaks(activity)
    status = F.when(F.size("broken_rules") == 0, F.lit("valid")).otherwise(F.lit("quarantined"))
    observation = Observation("rule_counts")
    observed = flagged.observe(
        observation,
        *[F.count_if(F.array_contains("broken_rules", r)).alias(r) for r in rules],
        F.count_if(F.size("broken_rules") == 0).alias("valid"))
    (observed.select(*ACTIVITY_COLUMNS, "broken_rules", status.alias("status"))
     .hint("rebalance", "status", "delivery_date")
     .write.mode("overwrite").partitionBy("status", "delivery_date").parquet(out_dir))
    counts = observation.get
    return spark.createDataFrame([(r, int(counts[r])) for r in [*rules, "valid"]],
                                 "rule string, rows bigint")


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table written by ``load_validated``."""
    return spark.read.parquet(f"{out_dir}/status=valid").drop("broken_rules")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/status=quarantined")


def activity_load_validated(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Validate the activity table into a clean and a quarantine table; rows per rule."""
    activity = read_activity(spark, tables_dir)
    return load_validated(spark, activity, out_dir or work_dir(spark, "activity-load"))
