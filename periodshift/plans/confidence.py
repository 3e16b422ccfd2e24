"""How far a movement can be trusted: intervals from a bootstrap in one pass.

Every activity row of both periods is drawn a random number of times, from a
Poisson distribution with mean 1, in each of DRAWS repetitions. Sums and counts of
the drawn rows give each repetition's movements; their percentiles are the interval.

The numbers come from a hash of the row's content, so every run draws the same,
in any order and on any number of machines. Equal rows are counted and drawn one
by one. Tasks add up their rows for all repetitions at once, as a matrix product,
and pass on one row per group and repetition. A group's rows are dealt to PARTS
tasks, so a large group isn't one task's work. Needs NumPy and PyArrow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.functions.change import relative_change
from periodshift.functions.dates import PeriodBounds
from periodshift.functions.metrics import measures, metrics_from_totals
from periodshift.operators.movers import metric_candidates
from periodshift.operators.turnover import in_two_periods
from periodshift.plans.weekly import detail_of, report_bounds
from periodshift.schemas import PROJECT_KEYS
from periodshift.sources.tables import read_activity

DRAWS = 200
PARTS = 16
#: Rows weighed at once, and groups that a task adds up before it passes them on.
CHUNK_ROWS = 4096
HELD_GROUPS = 1000

# Chances of at most 0, 1, 2, ... events when one is expected.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 18)]))


def poisson_weights(seeds: np.ndarray, draws: int) -> np.ndarray:
    """One Poisson number with mean 1 for every seed and repetition."""
    with np.errstate(over="ignore"):
        mixed = seeds.astype(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    uniform = ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(_POISSON, uniform, side="right").astype(float)


def _add_up(names: list[str], draws: int):
    """Sums of each group's rows in every repetition; a batch has group, seed, copies and the values."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            sums = np.concatenate(list(held.values())) if held else np.zeros((0, 2 * len(names)))
            columns = [np.repeat(np.array(list(held), np.int64), draws), np.tile(np.arange(draws), len(held)), *sums.T]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=[
                "group", "draw", *[f"{n}_{part}" for part in ("sum", "count") for n in names]])

        for batch in batches:
            values = np.stack([batch[n].to_numpy(zero_copy_only=False).astype(float) for n in names], axis=1)
            known = ~np.isnan(values)
            values = np.concatenate([np.where(known, values, 0), known], axis=1)
            copies = batch["copies"].to_numpy()
            number = np.repeat(np.arange(len(copies)), copies)
            nth = np.arange(number.size) - np.repeat(np.cumsum(copies) - copies, copies)
            groups, seeds = batch["group"].to_numpy(), batch["seed"].to_numpy()
            for start in range(0, number.size, CHUNK_ROWS):
                rows, copy = number[start:start + CHUNK_ROWS], nth[start:start + CHUNK_ROWS]
                order = np.argsort(groups[rows], kind="stable")
                rows, copy = rows[order], copy[order]
                weights = poisson_weights(seeds[rows] ^ (copy << 20), draws)
                found, first = np.unique(groups[rows], return_index=True)
                for group, low, high in zip(found.tolist(), first, [*first[1:], rows.size], strict=True):
                    part = weights[low:high].T @ values[rows[low:high]]
                    held[group] = held[group] + part if group in held else part
                if len(held) >= HELD_GROUPS:
                    yield passed_on()
        yield passed_on()
    return add


def movement_intervals(activity: DataFrame, bounds: PeriodBounds, keys: Sequence[str] = PROJECT_KEYS,
                       draws: int = DRAWS, levels: tuple[float, float] = (0.05, 0.95)) -> DataFrame:
    """(keys, metric, low, high) for the measured metrics of groups in both periods."""
    present = in_two_periods(activity, bounds).dropna(subset=list(keys))
    names, values = list(measures()), measures()
    content = list(activity.columns)
    seeded = present.withColumn("seed", F.xxhash64(*content)).withColumn("_part", F.pmod("seed", F.lit(PARTS)))
    # The grouping below needs no shuffle of its own.
    copies = seeded.repartition(*keys, "_part").groupBy(*keys, "_part", *[c for c in content if c not in keys], "_is_current", "seed").agg(
        F.count(F.lit(1)).alias("copies"))
    group = F.xxhash64(*keys, "_is_current")
    drawn = copies.select(group.alias("group"), "seed", "copies", *[v.alias(n) for n, v in values.items()]).mapInArrow(
        _add_up(names, draws), "group long, draw long, " + ", ".join(f"{n}_{p} double" for p in ("sum", "count") for n in names))
    totals = drawn.groupBy("group", "draw").agg(*[F.sum(c).alias(c) for c in drawn.columns[2:]])
    # A sum over no drawn value is no value.
    totals = totals.withColumns({f"{n}_sum": F.when(F.col(f"{n}_count") > 0, F.col(f"{n}_sum")) for n in names})
    measured = metrics_from_totals()
    told = totals.select("group", "draw", *[c.alias(n) for n, c in measured.items()])

    groups = present.select(*keys).distinct()
    now = groups.select(*keys, F.xxhash64(*keys, F.lit(True)).alias("group")).join(told, "group").drop("group")
    before = groups.select(*keys, F.xxhash64(*keys, F.lit(False)).alias("group")).join(told, "group").drop("group")
    before = before.select(*keys, "draw", *[F.col(n).alias(f"{n}_prev") for n in measured])
    changes = now.join(before, [*keys, "draw"]).select(*keys, F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), relative_change(F.col(n), F.col(f"{n}_prev")).alias("movt")) for n in measured])))
    finite = changes.where(F.abs("movt") < float("inf"))
    ends = F.percentile("movt", F.array(*[F.lit(level) for level in levels]))
    return finite.groupBy(*keys, "metric").agg(ends.alias("_ends")).select(
        *keys, "metric", F.col("_ends")[0].alias("low"), F.col("_ends")[1].alias("high"))


def movement_confidence(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Every finite movement of a measured metric with its 90% interval."""
    activity = read_activity(spark, tables_dir)
    bounds = report_bounds(activity, as_of, days)
    found = metric_candidates(detail_of(activity, bounds)).where(
        F.col("metric").isin(list(metrics_from_totals())) & (F.abs("movt") < float("inf")))
    return found.select(*PROJECT_KEYS, "metric", "movt").join(
        movement_intervals(activity, bounds), [*PROJECT_KEYS, "metric"], "left")
