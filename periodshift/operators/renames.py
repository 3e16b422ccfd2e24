"""Names that follow one another under one id.

A name's span runs from its first to its last day. Name B continues name A when A
is the last to end before B begins, and B the first to begin after A has ended.
Names whose spans share a day stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from periodshift.operators.sizing import broadcast_if_small
from periodshift.session import work_dir


def name_continuations(activity: DataFrame, id: str, name: str, before, date_col: str = "delivery_date") -> DataFrame:
    """(id, old, new) for every name that another one continues, by rows dated before ``before``.

    Begins and ends stand in one row of events per id. Going forwards, a running
    best gives every begin the name that ended last; going backwards, it gives
    every end the name that begins first. Of equals the smallest name counts.
    """
    spans = (activity.where(F.col(id).isNotNull() & F.col(name).isNotNull() & (F.col(date_col) < F.lit(before)))
             .groupBy(F.col(id).alias("id"), F.col(name).alias("name"))
             .agg(F.unix_date(F.min(date_col)).alias("begin"), F.unix_date(F.max(date_col)).alias("end")))
    events = spans.select("id", "name", F.inline(F.array(
        F.struct(F.col("begin").alias("day"), F.lit(0).alias("ends")), F.struct(F.col("end").alias("day"), F.lit(1).alias("ends")))))
    # On one day begins come first, so a name that ends that day has not ended before them.
    order = Window.partitionBy("id").orderBy("day", "ends", "name")
    ended = F.when(F.col("ends") == 1, F.struct((-F.col("day")).alias("order"), F.col("name").alias("name")))
    begun = F.when(F.col("ends") == 0, F.struct(F.col("day").alias("order"), F.col("name").alias("name")))
    met = events.select("id", "name", "ends",
                        F.min(ended).over(order.rowsBetween(Window.unboundedPreceding, -1))["name"].alias("earlier"),
                        F.min(begun).over(order.rowsBetween(1, Window.unboundedFollowing))["name"].alias("later"))
    forwards = met.where("ends = 1 AND later IS NOT NULL").select("id", F.col("name").alias("old"), F.col("later").alias("new"))
    backwards = met.where("ends = 0 AND earlier IS NOT NULL").select("id", F.col("earlier").alias("old"), F.col("name").alias("new"))
    return forwards.intersect(backwards)


def latest_names(continuations: DataFrame) -> DataFrame:
    """(id, old, new) with the last name of each chain. Every pass doubles the reach."""
    spark = continuations.sparkSession
    folder = work_dir(spark, "renames")
    for step in range(64):
        path = f"{folder}/{step}"
        continuations.write.parquet(path)
        links = spark.read.schema(continuations.schema).parquet(path)
        further = links.select("id", F.col("old").alias("new"), F.col("new").alias("last"))
        joined = links.join(further, ["id", "new"], "left")
        if joined.where("last IS NOT NULL").isEmpty():
            break
        continuations = joined.select("id", "old", F.coalesce("last", "new").alias("new"))
    return links


def with_latest_names(activity: DataFrame, id: str, name: str, before, date_col: str = "delivery_date") -> DataFrame:
    """The activity with every name replaced by the last one that continues it."""
    names = broadcast_if_small(latest_names(name_continuations(activity, id, name, before, date_col)))
    renamed = activity.join(names, (F.col(id) == F.col("id")) & (F.col(name) == F.col("old")), "left")
    return renamed.withColumn(name, F.coalesce("new", name)).select(activity.columns)
