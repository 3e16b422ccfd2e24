"""Per-group metrics for one period and for two adjacent periods.

Two periods come from **one scan**: every row of both periods is read
once, tagged current or previous, and grouped on (keys, period); the small
per-period result is then pivoted to one row per key. That replaces the
classic shape (aggregate each period, then left-join the two), which reads
the table twice and adds a join; the join semantics are kept exactly:

* a group is reported when it has rows in the current period;
* its ``_prev`` columns are filled only when the same key, with no NULL
  part, has rows in the previous period - otherwise every ``_prev`` column
  is NULL, counts included, as a failed left join leaves it;
* a group with only previous rows is not reported (see ``departed_groups``).

Distinct counts use Spark's distinct-aggregate rewrite: rows are expanded
once per distinct column (three times here), combined map-side, and
shuffled on (key, period, value), so a hot key is spread over its distinct
values rather than sent to one task. The pivot moves two rows per key.

Many report dates at once (backfills, triggered runs) use the same shape:
each row is matched to the requests whose periods contain its date through
a small broadcast table of (request, date, role), and the grouping adds the
request columns. The report's own metrics are first added up over spans of days
that lie in the same periods, so overlapping requests share that work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodshift.functions.dates import PeriodBounds
from periodshift.functions.metrics import Metric, measures, metrics_from_totals
from periodshift.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small

CURRENT_ROWS = "_current_rows"
PREVIOUS_ROWS = "_previous_rows"
_IS_CURRENT = "_is_current"


def summarise_period(activity: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                     start: dt.date, end: dt.date, date_col: str = "delivery_date",
                     suffix: str = "") -> DataFrame:
    """Metrics per group over rows dated ``start`` to ``end`` inclusive.

    NULL keys form their own group and names are compared exactly.
    """
    rows = activity.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    return rows.groupBy(*keys).agg(*[m.aggregate().alias(m.name + suffix) for m in metrics])


def _per_period(rows: DataFrame, group_cols: Sequence[str], metrics: Sequence[Metric]) -> DataFrame:
    """Row count and metrics per group and period (``_is_current`` true or false)."""
    return rows.groupBy(*group_cols, _IS_CURRENT).agg(
        F.count(F.lit(1)).alias("_rows"), *[m.aggregate().alias(m.name) for m in metrics])


def _pivot_periods(per_period: DataFrame, group_cols: Sequence[str],
                   metrics: Sequence[Metric]) -> DataFrame:
    """One row per group: each period's row count, metrics and ``_prev`` metrics.

    Each group has at most one row per period, so ``max`` just picks it.
    """
    cur = F.col(_IS_CURRENT)
    prev = ~cur
    return per_period.groupBy(*group_cols).agg(
        F.coalesce(F.max(F.when(cur, F.col("_rows"))), F.lit(0)).alias(CURRENT_ROWS),
        F.coalesce(F.max(F.when(prev, F.col("_rows"))), F.lit(0)).alias(PREVIOUS_ROWS),
        *[F.max(F.when(cur, F.col(m.name))).alias(m.name) for m in metrics],
        *[F.max(F.when(prev, F.col(m.name))).alias(m.prev) for m in metrics])


def summarise_two_periods(activity: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                          bounds: PeriodBounds, date_col: str = "delivery_date") -> DataFrame:
    """Both periods' metrics per group, with each period's row count.

    The date range of both periods is one predicate, pushed into the scan.
    """
    d = F.col(date_col)
    rows = (activity
            .where(d.between(F.lit(bounds.previous_start), F.lit(bounds.current_end)))
            .withColumn(_IS_CURRENT, d >= F.lit(bounds.current_start)))
    return _pivot_periods(_per_period(rows, keys, metrics), keys, metrics)


def summarise_weekly_windows(activity: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                             last_as_of: dt.date, report_dates: int, days: int = 7,
                             date_col: str = "delivery_date") -> DataFrame:
    """``summarise_two_periods`` for ``report_dates`` report dates ``days`` apart,
    ending at ``last_as_of``, with ``as_of`` as the first column.

    When report dates are one period apart, a report date's current period
    is the next one's previous period. Each row is therefore aggregated once,
    into its period window, and each window's summary is used twice: as the
    current period of one report date and the previous period of the next.
    """
    d = F.col(date_col)
    first = last_as_of - dt.timedelta(days=days * (report_dates + 1))
    window = F.floor((F.datediff(F.lit(last_as_of), d) - 1) / F.lit(days)).cast("int")
    rows = (activity.where(d.between(F.lit(first), F.lit(last_as_of - dt.timedelta(days=1))))
            .withColumn("_window", window)
            .withColumn(_IS_CURRENT, F.lit(True)))
    per_window = _per_period(rows, ["_window", *keys], metrics).drop(_IS_CURRENT)
    roles = F.array(
        F.struct(F.col("_window").alias("_report"), F.lit(True).alias(_IS_CURRENT)),
        F.struct((F.col("_window") - 1).alias("_report"), F.lit(False).alias(_IS_CURRENT)))
    both = (per_window.select("*", F.inline(roles)).drop("_window")
            .where(F.col("_report").between(0, report_dates - 1))
            .withColumn("as_of", F.date_sub(F.lit(last_as_of), F.col("_report") * days))
            .drop("_report"))
    return _pivot_periods(both, ["as_of", *keys], metrics)


def summarise_daily_windows(activity: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                            first_as_of: dt.date, last_as_of: dt.date, days: int = 7,
                            date_col: str = "delivery_date") -> DataFrame:
    """``summarise_two_periods`` for every day as report date, ``as_of`` first.

    Periods of neighbouring days overlap. Each row is aggregated once, into its
    day; a day's sums then count for the ``days`` report dates after it. Distinct
    values can't be added up like that. A value seen on a day counts until
    ``days`` later or until it is seen again, whichever comes first, so it enters
    and leaves every period once, and running sums of entries and exits are exact.
    """
    first_window = first_as_of - dt.timedelta(days=days)
    day = F.col(date_col)
    rows = activity.where(day.between(F.lit(first_window - dt.timedelta(days=days)),
                                      F.lit(last_as_of - dt.timedelta(days=1)))).withColumn("_day", day)
    values = measures()
    totals = [f"{name}_{part}" for name in values for part in ("sum", "count")]
    per_day = rows.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_rows"), *[
        total(value).alias(f"{name}_{part}") for name, value in values.items()
        for part, total in (("sum", F.sum), ("count", F.count))])
    counted = {m.name: m.distinct_of for m in metrics if m.distinct_of}
    sums = per_day.select(*keys, F.explode(F.sequence(F.date_add("_day", 1), F.date_add("_day", days))).alias("as_of"),
                          "_rows", *totals, *[F.lit(0).alias(name) for name in counted])

    seen = rows.select(*keys, "_day", F.inline(F.array(*[
        F.struct(F.lit(name).alias("_metric"), F.col(column).cast("string").alias("_value"))
        for name, column in counted.items()]))).where(F.col("_value").isNotNull()).distinct()
    again = F.lead("_day").over(Window.partitionBy(*keys, "_metric", "_value").orderBy("_day"))
    leaves = F.date_add(F.least(F.date_add("_day", days), again), 1)
    steps = seen.withColumn("_leaves", leaves).select(*keys, "_metric", F.inline(F.array(
        F.struct(F.date_add("_day", 1).alias("as_of"), F.lit(1).alias("_step")),
        F.struct(F.col("_leaves").alias("as_of"), F.lit(-1).alias("_step")))))
    changes = steps.groupBy(*keys, "as_of").agg(
        *[F.sum(F.when(F.col("_metric") == name, F.col("_step")).otherwise(0)).alias(name) for name in counted])

    # A key has one row per date from here on.
    both = sums.unionByName(changes, allowMissingColumns=True).groupBy(*keys, "as_of").agg(
        *[F.sum(c).alias(c) for c in ("_rows", *totals, *counted)])
    upto = Window.partitionBy(*keys).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    running = both.select(*keys, "as_of", "_rows", *totals, *[F.sum(name).over(upto).alias(name) for name in counted])
    windows = running.where("_rows > 0").select(
        *keys, "as_of", "_rows", *counted, *[column.alias(name) for name, column in metrics_from_totals().items()])
    roles = F.array(F.struct(F.col("as_of").alias("_report"), F.lit(True).alias(_IS_CURRENT)),
                    F.struct(F.date_add("as_of", days).alias("_report"), F.lit(False).alias(_IS_CURRENT)))
    reported = windows.select("*", F.inline(roles)).drop("as_of").withColumnRenamed("_report", "as_of")
    return _pivot_periods(reported.where(F.col("as_of").between(F.lit(first_as_of), F.lit(last_as_of))),
                          ["as_of", *keys], metrics)


def request_days(requests: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Expand (as_of, period_days) requests into one row per covered date.

    Each request covers ``2 * period_days`` dates; ``_is_current`` marks the
    later half. Only days from ``first_day`` to ``last_day`` are listed, so a
    period of any length costs no more than the activity's own days.
    """
    nearest = F.greatest(F.lit(1), F.datediff("as_of", F.lit(last_day)))
    furthest = F.least(F.col("period_days").cast("bigint") * 2,
                       F.datediff("as_of", F.lit(first_day)).cast("bigint")).cast("int")
    offsets = F.when(nearest <= furthest, F.sequence(nearest, furthest))
    return (requests.select("as_of", "period_days", F.explode(offsets).alias("_offset"))
            .select("as_of", "period_days",
                    F.date_sub(F.col("as_of"), F.col("_offset")).alias("_day"),
                    (F.col("_offset") <= F.col("period_days")).alias(_IS_CURRENT)))


def summarise_two_periods_for_requests(activity: DataFrame, requests_by_day: DataFrame,
                                       keys: Sequence[str], metrics: Sequence[Metric],
                                       date_col: str = "delivery_date",
                                       date_range: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """``summarise_two_periods`` for many (as_of, period_days) requests in one pass.

    ``requests_by_day`` comes from ``request_days``; the caller decides
    whether to broadcast it (it is small and its size is known). Each
    activity row joins the requests that cover its date. ``date_range``
    (first and last covered date) is pushed into the scan.
    """
    rows = activity
    if date_range is not None:
        rows = rows.where(F.col(date_col).between(F.lit(date_range[0]), F.lit(date_range[1])))
    joined = rows.join(requests_by_day, F.col(date_col) == F.col("_day"), "inner")
    group = ["as_of", "period_days", *keys]
    return _pivot_periods(_per_period(joined, group, metrics), group, metrics)


def summarise_spans_for_requests(activity: DataFrame, requests_by_day: DataFrame, keys: Sequence[str],
                                 metrics: Sequence[Metric], date_col: str = "delivery_date",
                                 date_range: tuple[dt.date, dt.date] | None = None,
                                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The same for distinct counts and metrics made of totals, with less work where requests overlap.

    Days that lie in the same periods form a span. Totals and distinct values are
    gathered once per span, and only these meet the requests: an activity row is
    not repeated for every request that covers it.
    """
    period = ["as_of", "period_days", _IS_CURRENT]
    spans = (requests_by_day.groupBy("_day").agg(F.array_sort(F.collect_list(F.struct(*period))).alias("_periods"))
             .groupBy("_periods").agg(F.min("_day").alias("_span"), F.collect_list("_day").alias("_days")))
    span_days = broadcast_if_small(spans.select("_span", F.explode("_days").alias("_day")), max_broadcast_rows)
    span_periods = broadcast_if_small(spans.select("_span", F.inline("_periods")), max_broadcast_rows)

    rows = activity
    if date_range is not None:
        rows = rows.where(F.col(date_col).between(F.lit(date_range[0]), F.lit(date_range[1])))
    rows = rows.join(span_days, F.col(date_col) == F.col("_day"))
    values = measures()
    counted = {m.name: m.distinct_of for m in metrics if m.distinct_of}
    # Each row stands once for its totals, without a metric, and once for each value that is counted.
    parts = [(None, F.lit(None)), *[(name, F.col(column)) for name, column in counted.items()]]
    entries = rows.select(*keys, "_span", *[value.alias(name) for name, value in values.items()], F.inline(F.array(*[
        F.struct(F.lit(name).cast("string").alias("_metric"), value.cast("string").alias("_value"))
        for name, value in parts])))
    whole = F.col("_metric").isNull()
    totals = ["_rows", *[f"{name}_{part}" for name in values for part in ("sum", "count")]]
    per_span = entries.where(whole | F.col("_value").isNotNull()).groupBy(*keys, "_span", "_metric", "_value").agg(
        F.count_if(whole).alias("_rows"), *[total(F.when(whole, F.col(name))).alias(f"{name}_{part}")
                                            for name in values for part, total in (("sum", F.sum), ("count", F.count))])
    sums = [F.sum(total).alias(total) for total in totals]
    per_value = per_span.join(span_periods, "_span").groupBy(*period, *keys, "_metric", "_value").agg(*sums)
    per_period = per_value.groupBy(*period, *keys).agg(
        *sums, *[F.count_if(F.col("_metric") == name).alias(name) for name in counted])
    group = ["as_of", "period_days", *keys]
    return _pivot_periods(per_period.withColumns(metrics_from_totals()), group, metrics)


def _all_keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def compare_periods(pair: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                    by: Sequence[str] = ()) -> DataFrame:
    """Current groups beside their previous-period metrics (left-join semantics).

    Columns: ``by``, keys, then each metric followed by its ``_prev``.
    """
    matched = (F.col(PREVIOUS_ROWS) > 0) & _all_keys_present(keys)
    cols = [*by, *keys]
    for m in metrics:
        cols += [F.col(m.name), F.when(matched, F.col(m.prev)).alias(m.prev)]
    return pair.where(F.col(CURRENT_ROWS) > 0).select(*cols)


def departed_groups(pair: DataFrame, keys: Sequence[str], metrics: Sequence[Metric],
                    by: Sequence[str] = ()) -> DataFrame:
    """Previous-period groups that no current group matches.

    A group whose key has a NULL part never matches, so it is always here;
    a renamed project appears under its old name.
    """
    unmatched = (F.col(CURRENT_ROWS) == 0) | ~_all_keys_present(keys)
    return (pair.where((F.col(PREVIOUS_ROWS) > 0) & unmatched)
            .select(*by, *keys, *[m.prev for m in metrics]))


def overall_comparison(activity: DataFrame, metrics: Sequence[Metric], bounds: PeriodBounds,
                       date_col: str = "delivery_date") -> DataFrame:
    """Both periods' metrics over all rows, with no grouping: always one row.

    A period without rows gives 0 for distinct counts and NULL otherwise.
    """
    pair = summarise_two_periods(activity, [], metrics, bounds, date_col)
    cols = []
    for m in metrics:
        for name in (m.name, m.prev):
            # A period with no rows has no per-period row to pivot; its
            # distinct counts are 0, as counting nothing gives.
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
                        if m.distinct_of else F.col(name))
    return pair.select(*cols)
