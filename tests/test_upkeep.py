"""Stored results that are kept up to date: histories, published tables and counts. Rows are made up for the tests."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from periodshift.operators.renames import latest_names, name_continuations
from periodshift.plans import stored_counts
from periodshift.plans.history_refresh import refresh_movement_history
from periodshift.schemas import ACTIVITY_SCHEMA
from periodshift.session import work_dir
from periodshift.sinks.published import publish, replace_published, stage_contents

START = dt.date(2024, 1, 1)


def activity(spark, seed, count=400, days=56):
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        day = START + dt.timedelta(days=draw.randrange(days))
        landed = dt.datetime.combine(day, dt.time(20), dt.timezone.utc) + dt.timedelta(days=draw.choice([0, 0, 0, 1, 12]))
        rows.append((draw.choice([1, 2, 3, None]), draw.choice(["a", "b", None]), draw.randrange(5), draw.choice("uvwxyz"),
                     draw.choice([day] * 30 + [None]), float(draw.randrange(9)), 1.0, 2.0, 50.0, None, 0.0, landed))
    return spark.createDataFrame(rows, ACTIVITY_SCHEMA)


def files(history):
    return {f: f.stat().st_mtime_ns for f in Path(history.removeprefix("file:")).glob("tables/*/*.parquet")}


def test_refresh_of_nothing(spark):
    none = spark.createDataFrame([], ACTIVITY_SCHEMA)
    assert refresh_movement_history(spark, none, f"{work_dir(spark, 'refresh')}/none").count() == 0


def test_readers_of_a_published_table_see_whole_contents(spark):
    folder = work_dir(spark, "published")
    name = "published_" + folder.rsplit("-", 1)[1]
    assert not replace_published(spark.range(0), name, folder) and not spark.catalog.tableExists(name)
    assert replace_published(spark.range(5), name, folder)
    contents, early = stage_contents(spark.range(7), folder), spark.table(name)
    assert spark.table(name).count() == 5
    publish(spark, name, contents)
    assert (early.count(), spark.table(name).count()) == (5, 7)
    with pytest.raises(Exception, match="broken"):
        replace_published(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")), name, folder)
    with pytest.raises(ValueError, match="other columns"):
        replace_published(spark.range(3).withColumnRenamed("id", "other"), name, folder)
    assert not replace_published(spark.range(0), name, folder) and spark.table(name).count() == 7


def test_stored_counts_answer_any_range_and_grow(spark):
    rows, folder = activity(spark, 2).cache(), work_dir(spark, "counts")
    parts = rows.randomSplit([1.0, 1.0, 1.0], 3)
    for part in (*parts, parts[0]):     # rows that are added twice change nothing
        stored_counts.add_activity(spark, part, folder)
    draw = random.Random(4)
    asked = {(START + dt.timedelta(days=draw.randrange(-5, 70)), draw.choice([1, 3, 7, 30, 2**31 - 1])) for _ in range(25)}
    got = stored_counts.count_in_ranges(spark, folder, spark.createDataFrame(sorted(asked), "as_of date, period_days int"))
    held = [r for r in rows.collect() if r.delivery_date]
    for as_of, days, *counts in got.collect():
        inside = [r for r in held if 0 < (as_of - r.delivery_date).days <= days]
        assert counts == [len({r[c] for r in inside} - {None}) for c in ("project_group_id", "project_id", "user_employee_code")]
        asked.remove((as_of, days))
    assert not asked


@pytest.mark.parametrize("spans,expected", [
    ("a 1-3, b 4-6, c 8-9", {"a": "c", "b": "c"}),              # a chain
    ("a 1-3, b 3-6", {}),                                       # a shared day keeps them apart
    ("a 1-9, b 2-3, c 5-6", {"b": "c"}),                        # a runs beside a rename
    ("a 1-2, b 1-2, c 4-5", {"a": "c"}),                        # both could continue: the smallest counts
    ("a 1-2, b 4-5, c 4-6", {"a": "b"}),
    ("a 1-2, b 4-9, c 5-6", {"a": "b"}),
    ("a 1-1", {})])
def test_names_that_continue_others(spark, spans, expected):
    rows = []
    for span in spans.split(", "):
        name, ends = span.split()
        rows += [(7, name, START + dt.timedelta(days=int(d))) for d in ends.split("-")]
    rows += [(None, "a", START), (None, "z", START + dt.timedelta(days=3)), (7, None, START), (7, "late", START + dt.timedelta(days=40))]
    table = spark.createDataFrame(rows, "id long, name string, delivery_date date")
    found = latest_names(name_continuations(table, "id", "name", START + dt.timedelta(days=30)))
    assert {r.old: r.new for r in found.collect()} == expected
