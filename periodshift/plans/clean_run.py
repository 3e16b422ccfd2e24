"""The weekly routine on cleaned activity, run after run.

A run takes in the rows that landed since the last one. Rows that break a rule go
to the quarantine with the rules they break. Of the others, rows that differ in
``loaded_at`` at most stand once in the clean table, under their earliest load
time, whichever run brought them. The run then brings the history of movement
tables up to date and writes the payload, both from the clean table.

Under the run's folder: ``clean`` (by delivery date and load), ``quarantine``,
``history``, ``payload`` and ``_state``. A load counts once it is noted in the
state, so a run that stops part-way is repeated and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.functions.dates import PeriodBounds
from periodshift.operators.quality import CONTENT_COLUMNS, flag_rule_breaks
from periodshift.plans.history_refresh import refresh_movement_history
from periodshift.plans.sql_files import without_repeats
from periodshift.plans.weekly import payload_of
from periodshift.schemas import ACTIVITY_COLUMNS, ACTIVITY_SCHEMA
from periodshift.sinks.tables import read_existing

_LOADS = "load bigint, taken_in bigint, rows bigint, clean bigint, repeats bigint, quarantined bigint"


def read_loads(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per completed load: its rows, split into clean, repeated and quarantined ones."""
    path = f"{out_dir}/_state/loads"
    if read_existing(spark, path) is None:
        return spark.createDataFrame([], _LOADS)
    return spark.read.schema(_LOADS).parquet(path)


def read_clean_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table, as far as its loads are complete."""
    loads = [r["load"] for r in read_loads(spark, out_dir).select("load").collect()]
    if not loads or read_existing(spark, f"{out_dir}/clean") is None:
        return spark.createDataFrame([], ACTIVITY_SCHEMA)
    clean = spark.read.parquet(f"{out_dir}/clean").where(F.col("load").isin(loads))
    return clean.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA])


def take_in(spark: SparkSession, activity: DataFrame, out_dir: str) -> None:
    """Add the rows that landed since the last load to the clean table or the quarantine."""
    last = read_loads(spark, out_dir).agg(F.max("taken_in"), F.max("load")).first()
    taken_in, load = last[0], 0 if last[1] is None else last[1] + 1
    new = activity if taken_in is None else activity.where(F.col("loaded_at") > F.timestamp_micros(F.lit(taken_in)))
    seen = new.agg(F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("loaded_at")).alias("upto"),
                   F.min("delivery_date").alias("first"), F.max("delivery_date").alias("last")).first()
    if not seen["rows"]:
        return
    # Rows that land from here on belong to the next load.
    flagged = flag_rule_breaks(new.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(seen["upto"]))))
    quarantine, clean = f"{out_dir}/quarantine/load={load}", f"{out_dir}/clean"
    flagged.where(F.size("broken_rules") > 0).write.mode("overwrite").parquet(quarantine)

    valid = without_repeats(flagged.where(F.size("broken_rules") == 0).select(*ACTIVITY_COLUMNS))
    held = read_clean_activity(spark, out_dir).where(F.col("delivery_date").between(F.lit(seen["first"]), F.lit(seen["last"])))
    held = held.select(*[F.col(c).alias(f"_{c}") for c in CONTENT_COLUMNS])
    same = F.lit(True)
    for c in CONTENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    (valid.join(held, same, "left_anti").withColumn("load", F.lit(load)).hint("rebalance", "delivery_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load", "delivery_date").parquet(clean))
    added = read_existing(spark, clean)
    n_clean = 0 if added is None else added.where(F.col("load") == load).count()
    n_bad = spark.read.parquet(quarantine).count()
    counts = (load, seen["upto"], seen["rows"], n_clean, seen["rows"] - n_clean - n_bad, n_bad)
    spark.createDataFrame([counts], _LOADS).coalesce(1).write.mode("append").parquet(f"{out_dir}/_state/loads")


def run_clean_week(spark: SparkSession, activity: DataFrame, bounds: PeriodBounds, out_dir: str) -> DataFrame:
    """Take in new activity, bring the history up to date and write the payload; returns the payload."""
    out = out_dir.rstrip("/")
    take_in(spark, activity, out)
    clean = read_clean_activity(spark, out)
    refresh_movement_history(spark, clean, f"{out}/history", bounds.as_of, bounds.days)
    payload_of(clean, bounds).write.mode("overwrite").parquet(f"{out}/payload")
    return spark.read.parquet(f"{out}/payload")
