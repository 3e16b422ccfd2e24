"""Per-metric views of a movement table: detail, candidates, movers, ranks.

The long view has one row per group and metric. Everything after it is
grouped by metric, so it is built from aggregates that combine map-side
(``min_by``, counts, sketches) or from windows with a row limit, which Spark
cuts down to the top rows of each task before the shuffle. No step sends
all rows of a metric to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodshift.functions.metrics import Metric, metric_label_column

VALUE_FIELDS = ["current_week_value", "previous_week_value", "movt"]


def metric_detail(movement: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                  by: Sequence[str] = ()) -> DataFrame:
    """One row per group and metric: current, previous and movement as doubles.

    Rows with a NULL movement and all-missing rows are kept. The rows come
    from ``inline`` over an array of one struct per metric, whose element
    type keeps every field nullable (``unpivot`` would take the first
    metric's struct type, where a count is never NULL).
    """
    per_metric = F.array(*[
        F.struct(F.lit(m.name).alias("metric"),
                 F.col(m.name).cast("double").alias("current_week_value"),
                 F.col(m.prev).cast("double").alias("previous_week_value"),
                 F.col(m.movt).cast("double").alias("movt"))
        for m in metrics])
    return movement.select(*by, *keys, F.inline(per_metric))


def metric_candidates(detail: DataFrame) -> DataFrame:
    """Detail rows with a movement to rank; infinite movements stay."""
    return detail.where(F.col("movt").isNotNull())


def label_metrics(detail: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Add each metric's display label; an unknown metric fails the query."""
    return detail.withColumn("label", metric_label_column(metrics))


def _winner_order(sign: int, tie_break: Sequence[str]) -> Column:
    movt = F.col("movt") if sign > 0 else -F.col("movt")
    return F.struct(movt.alias("_m"), *[F.col(c) for c in tie_break])


def top_movers(candidates: DataFrame, keys: Sequence[str], by: Sequence[str] = (),
               tie_break: Sequence[str] | None = None) -> DataFrame:
    """Per metric, the candidate with the greatest and with the least movement.

    Ties go to the smallest ``tie_break`` columns (the keys by default),
    strings in code-point order. ``min_by`` over a struct is an ordinary
    aggregate, so each task keeps one winner per metric before the shuffle.
    """
    tie_break = list(keys if tie_break is None else tie_break)
    row = F.struct(*[F.col(k) for k in keys], *[F.col(f) for f in VALUE_FIELDS])
    return candidates.groupBy(*by, "metric").agg(
        F.min_by(row, _winner_order(-1, tie_break)).alias("data_max"),
        F.min_by(row, _winner_order(+1, tie_break)).alias("data_min"))


def movers_long(top: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Two rows per ``top_movers`` row: direction 'max' and 'min', fields as columns."""
    both = F.array(
        F.struct(F.lit("max").alias("direction"), F.col("data_max").alias("w")),
        F.struct(F.lit("min").alias("direction"), F.col("data_min").alias("w")))
    return (top.select(*by, "metric", F.inline(both))
            .select(*by, "metric", "direction",
                    *[F.col(f"w.{k}").alias(k) for k in keys],
                    *[F.col(f"w.{f}").alias(f) for f in VALUE_FIELDS]))


def top_k_movers(candidates: DataFrame, keys: Sequence[str], k: int = 5,
                 by: Sequence[str] = ()) -> DataFrame:
    """Per metric and direction, the ``k`` highest or lowest movements, ranked.

    Each candidate is seen twice, once per direction, with a sort value of
    ``-movt`` or ``movt``; one ``row_number`` window with a limit keeps the
    first ``k``. Spark applies the limit inside each task before the
    shuffle, so only ``k`` rows per task and metric move.
    """
    both = F.array(
        F.struct(F.lit("max").alias("direction"), (-F.col("movt")).alias("_sort")),
        F.struct(F.lit("min").alias("direction"), F.col("movt").alias("_sort")))
    doubled = candidates.select("*", F.inline(both))
    order = Window.partitionBy(*by, "metric", "direction").orderBy(
        F.col("_sort").asc(), *[F.col(c).asc() for c in keys])
    ranked = doubled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*by, "metric", "direction", F.col("rank").cast("int").alias("rank"),
                         *keys, *VALUE_FIELDS)


def metric_ranks(candidates: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Each candidate's competition rank on its metric, from the top and the bottom.

    ``rank_desc`` is 1 + the number of candidates with a greater movement,
    ``rank_asc`` 1 + the number with a smaller one. The counts come from a
    histogram of distinct movement values: movements are rounded to two
    places, so a metric has far fewer distinct values than rows, and only
    that histogram is ordered in one window per metric. The ranks are then
    joined back on (metric, movement).
    """
    part = [*by, "metric"]
    hist = candidates.groupBy(*part, "movt").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*part).orderBy(F.col("movt").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    below = Window.partitionBy(*part).orderBy(F.col("movt").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(
        *part, "movt",
        (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("rank_desc"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(below), F.lit(0))).cast("int").alias("rank_asc"))
    return (candidates.join(ranks, [*part, "movt"], "inner")
            .select(*by, "metric", *keys, "movt", "rank_desc", "rank_asc"))


def movement_distribution(detail: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per metric: rows, candidates, and how many rose, fell, held or jumped."""
    movt = F.col("movt")
    kind = (F.when(movt.isNull(), F.lit("missing"))
            .when(movt == F.lit(float("inf")), F.lit("up_infinite"))
            .when(movt == F.lit(float("-inf")), F.lit("down_infinite"))
            .when(movt > 0, F.lit("increases"))
            .when(movt < 0, F.lit("decreases"))
            .otherwise(F.lit("unchanged")))
    kinds = ["increases", "decreases", "unchanged", "up_infinite", "down_infinite"]
    tagged = detail.select(*by, "metric", kind.alias("_kind"))
    return tagged.groupBy(*by, "metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_kind") != "missing", 1).otherwise(0)).cast("bigint").alias("candidates"),
        *[F.sum(F.when(F.col("_kind") == k, 1).otherwise(0)).cast("bigint").alias(k)
          for k in kinds])


def movement_quantiles(candidates: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                       accuracy: int = 10_000, by: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles of each metric's finite movements.

    ``percentile_approx`` keeps a mergeable summary per task; with
    ``accuracy`` A the rank error is at most n / A.
    """
    movt = F.col("movt")
    finite = candidates.where(movt.isNotNull() & (F.abs(movt) != F.lit(float("inf"))))
    q = F.percentile_approx(movt, list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return (finite.groupBy(*by, "metric")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "metric", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))
