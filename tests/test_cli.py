"""The command line runs the jobs and single reports."""

import uuid

from periodshift.cli import main
from periodshift.plans import weekly
from periodshift.session import ensure_checkpoint_dir


def test_report_command_writes_the_report(spark, sf001, capsys):
    out = f"{ensure_checkpoint_dir(spark)}/cli-{uuid.uuid4().hex[:10]}"
    assert main(["report", "movement_table", "--tables", sf001, "--out", out,
                 "--as-of", "2025-12-29"]) == 0
    written = spark.read.parquet(out)
    assert written.count() == weekly.movement_table(spark, sf001, as_of="2025-12-29").count()
    assert "movement_table" in capsys.readouterr().out


def test_weekly_command_prints_its_outputs(spark, sf001, capsys):
    out = f"{ensure_checkpoint_dir(spark)}/cli-{uuid.uuid4().hex[:10]}"
    assert main(["weekly", "--tables", sf001, "--out", out]) == 0
    printed = capsys.readouterr().out
    for name in ("movement_csv", "movement_present_csv", "metric_detail", "report_payload"):
        assert name in printed
