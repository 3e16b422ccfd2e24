"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save(frame: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    The rest of a job then starts from files that survive a lost executor.
    """
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each pass joins every node to the neighbour, or itself, that comes first in
    an order drawn anew for the pass, and keeps the links between what remains.
    The graph shrinks by a constant share each time, whatever its shape, and a
    node with very many neighbours only meets pre-aggregated minima.
    """
    links = save(links.where("a != b").select("a", "b").distinct(), f"{folder}/links")
    labels = None
    for step in range(10_000):
        if links.isEmpty():
            break
        def drawn(node: str, salt: int = step):
            return F.struct(F.xxhash64(node, F.lit(salt)).alias("draw"), F.col(node).alias("id"))
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        heads = ends.groupBy("a").agg(F.min(drawn("b")).alias("first"))
        heads = save(heads.select(F.col("a").alias("node"),
                                  F.least("first", drawn("a"))["id"].alias("head")),
                     f"{folder}/heads-{step}")
        if labels is None:
            labels = heads.select("node", F.col("head").alias("root"))
        else:
            later = heads.select(F.col("node").alias("root"), "head")
            labels = labels.join(later, "root", "left").select(
                "node", F.coalesce("head", "root").alias("root"))
        labels = save(labels, f"{folder}/labels-{step}")
        for end in ("a", "b"):
            links = links.join(heads.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("head", end)
        links = save(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .distinct(), f"{folder}/links-{step}")
    if labels is None:
        return spark.createDataFrame([], "node long, component long")
    names = save(labels.groupBy("root").agg(F.min("node").alias("component")), f"{folder}/names")
    return labels.join(names, "root").select("node", "component")
