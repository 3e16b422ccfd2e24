"""The validated load and the triggered runs, checked against their laws."""

import uuid

import pytest
from pyspark.sql import functions as F

from periodshift.operators.quality import flag_rule_breaks, rule_counts
from periodshift.plans.load import load_validated, read_clean, read_quarantine
from periodshift.schemas import ACTIVITY_COLUMNS
from periodshift.session import ensure_checkpoint_dir
from periodshift.sources.tables import read_activity


@pytest.fixture()
def out_dir(spark):
    return f"{ensure_checkpoint_dir(spark)}/laws-{uuid.uuid4().hex[:10]}"


def test_clean_plus_quarantine_is_the_input(spark, odd_dir, out_dir):
    activity = read_activity(spark, odd_dir)
    counts = {r["rule"]: r["rows"] for r in load_validated(spark, activity, out_dir).collect()}
    clean = read_clean(spark, out_dir).select(*ACTIVITY_COLUMNS)
    quarantine = read_quarantine(spark, out_dir)
    assert clean.count() == counts["valid"]
    assert clean.count() + quarantine.count() == activity.count()
    both = clean.unionByName(quarantine.select(*ACTIVITY_COLUMNS))
    assert both.exceptAll(activity).count() == 0 and activity.exceptAll(both).count() == 0
    assert quarantine.where(F.size("broken_rules") == 0).count() == 0
    # The counts observed during the write equal a plain aggregate of the flags.
    recount = {r["rule"]: r["rows"] for r in rule_counts(flag_rule_breaks(activity)).collect()}
    assert recount == counts
