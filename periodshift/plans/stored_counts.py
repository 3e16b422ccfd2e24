"""Exact distinct counts for any range of days, from a stored summary.

Every distinct project, workflow and agent gets a number of its own. For each day
the summary holds the numbers seen as bitmaps, cut into buckets. The counts of a
range are the bits set in the union of its days' bitmaps, so no activity is read
again, however often a value recurs.

Adding rows gives new values new numbers and appends bitmaps for the days they
fall on. Unions don't mind repeats: rows may be added twice, also after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.operators.counts import HEADLINE_ENTITIES
from periodshift.operators.sizing import broadcast_if_small
from periodshift.operators.summary import request_days
from periodshift.operators.triggers import report_requests, resolve_triggers
from periodshift.session import work_dir
from periodshift.sinks.tables import read_existing
from periodshift.sources.tables import read_activity, read_triggers

_NUMBERS = "entity string, value string, number bigint"
_BITMAPS = "entity string, day date, bucket bigint, bitmap binary"

#: `distinct_counts_any_range` counted from the activity itself, for DuckDB.
DISTINCT_COUNTS_ANY_RANGE_SQL = """
WITH first AS (SELECT trigger_id, arg_min(struct_pack(a := as_of, p := period_days, f := fired_at),
                                          struct_pack(f := fired_at, t := attempt)) AS t
               FROM report_triggers GROUP BY trigger_id),
requests AS (SELECT DISTINCT coalesce(t.a, (t.f AT TIME ZONE 'UTC')::DATE) AS as_of, coalesce(t.p, 7)::INTEGER AS period_days
             FROM first WHERE coalesce(t.p, 7) > 0)
SELECT r.as_of, r.period_days, count(DISTINCT project_group_id) AS num_projects,
  count(DISTINCT project_id) AS num_workflows, count(DISTINCT user_employee_code) AS num_agents
FROM requests r LEFT JOIN agent_productivity a
  ON a.delivery_date < r.as_of AND (r.as_of - a.delivery_date) <= r.period_days
GROUP BY r.as_of, r.period_days
"""


def add_activity(spark: SparkSession, activity: DataFrame, summary_dir: str) -> None:
    """Add rows of activity to the summary; rows without a delivery date are in no range."""
    numbers_path, bitmaps_path = f"{summary_dir}/numbers", f"{summary_dir}/bitmaps"
    entities = F.array(*[F.struct(F.lit(name).alias("entity"), F.col(column).cast("string").alias("value"))
                         for name, column in HEADLINE_ENTITIES])
    seen = (activity.where(F.col("delivery_date").isNotNull())
            .select(F.col("delivery_date").alias("day"), F.inline(entities))
            .where(F.col("value").isNotNull()).distinct())
    staged = f"{work_dir(spark, 'stored-counts')}/seen"
    seen.write.parquet(staged)
    seen = spark.read.parquet(staged)

    new, base = seen.select("entity", "value").distinct(), 0
    if read_existing(spark, numbers_path) is not None:
        known = spark.read.schema(_NUMBERS).parquet(numbers_path)
        new = new.join(known, ["entity", "value"], "left_anti")
        # Every writing task numbers within a range of 2**33; the next free ranges follow.
        base = ((known.agg(F.max("number")).first()[0] or 0) >> 33) + 1 << 33
    new.withColumn("number", F.lit(base) + F.monotonically_increasing_id()).write.mode("append").parquet(numbers_path)

    numbered = seen.join(spark.read.schema(_NUMBERS).parquet(numbers_path), ["entity", "value"])
    bitmaps = numbered.groupBy("entity", "day", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"))
    bitmaps.write.mode("append").parquet(bitmaps_path)


def count_in_ranges(spark: SparkSession, summary_dir: str, requests: DataFrame) -> DataFrame:
    """Distinct projects, workflows and agents in the ``period_days`` days before each
    ``as_of``. A range without activity gives zeros."""
    bitmaps = spark.read.schema(_BITMAPS).parquet(f"{summary_dir}/bitmaps")
    span = bitmaps.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    names = [name for name, _ in HEADLINE_ENTITIES]
    if span["first"] is None:
        return requests.select("as_of", "period_days", *[F.lit(0).cast("bigint").alias(n) for n in names])
    days = request_days(requests, span["first"], span["last"]).where("_is_current").drop("_is_current")
    merged = (bitmaps.join(broadcast_if_small(days), F.col("day") == F.col("_day"))
              .groupBy("as_of", "period_days", "entity", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap")))
    counts = merged.groupBy("as_of", "period_days").agg(
        *[F.sum(F.when(F.col("entity") == n, F.bitmap_count("bitmap"))).alias(n) for n in names])
    return requests.select("as_of", "period_days").join(counts, ["as_of", "period_days"], "left").fillna(0, names)


def distinct_counts_any_range(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Distinct projects, workflows and agents in the period of every requested report."""
    folder = summary_dir or work_dir(spark, "distinct-counts")
    add_activity(spark, read_activity(spark, tables_dir), folder)
    return count_in_ranges(spark, folder, report_requests(resolve_triggers(read_triggers(spark, tables_dir))))
