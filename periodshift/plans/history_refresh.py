"""Keeps the history of weekly movement tables up to date as activity lands.

A row of activity belongs to the periods of two report dates. A refresh looks at
the rows that landed since the last one, restates the report dates whose periods
they fall in, adds the dates that have become due, and leaves all other dates'
files alone. It reads the touched dates' days only.

``<history>/_state`` notes, for every report date, up to which load time its
table is complete. It is written after the tables: a refresh that stops part-way
is simply repeated, and replaces what the first attempt wrote. A row must land
with a later load time than all rows that a refresh has already taken in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.functions.change import utc_date
from periodshift.functions.dates import to_date
from periodshift.functions.metrics import productivity_metrics
from periodshift.operators import summary
from periodshift.operators.movement import add_movements
from periodshift.plans.requests import weekly_report_dates
from periodshift.schemas import PROJECT_KEYS
from periodshift.sinks.tables import read_existing

_STATE = "as_of date, taken_in bigint"


def _within(day: Column, dates: list[dt.date], days: int) -> Column:
    """Whether a day lies in the two periods of any report date."""
    spans: list[list[dt.date]] = []
    for as_of in sorted(dates):
        start, end = as_of - dt.timedelta(days=2 * days), as_of - dt.timedelta(days=1)
        if spans and start <= spans[-1][1] + dt.timedelta(days=1):
            spans[-1][1] = end
        else:
            spans.append([start, end])
    inside = F.lit(False)
    for start, end in spans:
        inside = inside | day.between(F.lit(start), F.lit(end))
    return inside


def _movements(activity: DataFrame, dates: list[dt.date], days: int) -> DataFrame:
    """The movement tables of some report dates that lie whole periods apart."""
    metrics = productivity_metrics()
    rows = activity.where(_within(F.col("delivery_date"), dates, days))
    count = (max(dates) - min(dates)).days // days + 1
    pair = summary.summarise_weekly_windows(rows, PROJECT_KEYS, metrics, max(dates), count, days)
    comparison = summary.compare_periods(pair.where(F.col("as_of").isin(dates)), PROJECT_KEYS, metrics, by=["as_of"])
    return add_movements(comparison, metrics, ["as_of", *PROJECT_KEYS])


def refresh_movement_history(spark: SparkSession, activity: DataFrame, history: str, last_as_of=None,
                             days: int = 7) -> DataFrame:
    """Bring the movement tables under ``history``, partitioned by ``as_of``, up to date.

    Without a history, every report date whose two periods lie in the data is
    written. ``last_as_of`` defaults to the last date due: the day after the
    newest activity, or the latest one before it that continues the history.

    Returns one row per report date: ``new_rows``, the newly landed rows in its
    two periods, and ``movement_rows``, the rows of its table now.
    """
    tables, state = f"{history.rstrip('/')}/tables", f"{history.rstrip('/')}/_state"
    noted = read_existing(spark, state)
    noted = spark.createDataFrame([], _STATE) if noted is None else spark.read.schema(_STATE).parquet(state)
    # One row per report date and refresh.
    done = noted.groupBy("as_of").agg(F.max("taken_in").alias("taken_in")).collect()
    taken_in = max((r["taken_in"] for r in done), default=None)
    known = {r["as_of"] for r in done if r["as_of"]}

    landed = F.unix_micros("loaded_at")
    new = activity if taken_in is None else activity.where(
        F.col("loaded_at") > F.timestamp_micros(F.lit(taken_in)))
    day = F.col("delivery_date")
    per_day = new.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("rows"), F.max(landed).alias("landed"),
        F.count_if(day <= utc_date(F.col("loaded_at"))).alias("sound")).collect()
    upto = max((r["landed"] for r in per_day), default=taken_in)

    first = min([r["delivery_date"] for r in per_day if r["delivery_date"]]
                + [d - dt.timedelta(days=2 * days) for d in known], default=None)
    if last_as_of is not None:
        last = to_date(last_as_of)
    else:
        newest = max([r["delivery_date"] + dt.timedelta(days=1) for r in per_day if r["sound"]] + list(known),
                     default=None)
        last = newest and (max(known) + (newest - max(known)) // dt.timedelta(days=days) * dt.timedelta(days=days)
                           if known else newest)
    dates = weekly_report_dates(first, last, days, days) if first and last else []
    if known and (last - max(known)).days % days:
        raise ValueError(f"report date {last} does not continue the history, which is {days} days apart")

    new_rows = {as_of: sum(r["rows"] for r in per_day if r["delivery_date"]
                           and 0 < (as_of - r["delivery_date"]).days <= 2 * days) for as_of in dates}
    touched = [d for d in dates if new_rows[d] or d not in known]
    if touched:
        rows = activity.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(upto))) if upto is not None else activity
        (_movements(rows, touched, days).hint("rebalance", "as_of").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(tables))
    if touched or upto != taken_in:
        spark.createDataFrame([(d, upto) for d in touched or [None]], _STATE).coalesce(1).write.mode("append").parquet(state)

    counts = spark.createDataFrame([(d, new_rows[d]) for d in dates], "as_of date, new_rows bigint")
    if read_existing(spark, tables) is None:
        return counts.withColumn("movement_rows", F.lit(0).cast("bigint"))
    held = read_movement_history(spark, history).groupBy("as_of").agg(F.count(F.lit(1)).alias("movement_rows"))
    return counts.join(held, "as_of", "left").fillna(0, ["movement_rows"])


def read_movement_history(spark: SparkSession, history: str) -> DataFrame:
    """The movement tables of a history, ``as_of`` first."""
    tables = spark.read.parquet(f"{history.rstrip('/')}/tables")
    return tables.select(F.col("as_of").cast("date").alias("as_of"), *[c for c in tables.columns if c != "as_of"])
