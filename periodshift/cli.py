"""Command line for scheduled runs.

    spark-submit --py-files periodshift.zip periodshift/cli.py weekly \
        --tables /data/in --out /data/reports --as-of 2025-12-29
    python -m periodshift report movement_table --tables /data/in --out /data/movement

Commands:

* ``weekly``    - the weekly job: snapshots, per-metric export, payload;
* ``backfill``  - the movement table for every past weekly report date;
* ``triggered`` - one run per distinct scheduler request;
* ``load``      - validate raw activity into a clean and a quarantine table;
* ``report``    - any single report, written as Parquet or CSV.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from periodshift.plans import checks, history, load, report_job, triggered, weekly
from periodshift.session import build_session
from periodshift.sinks.files import write_csv

_REPORT_MODULES = (weekly, checks, history)


def _reports() -> dict:
    found = {}
    for module in _REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and "out_dir" not in params:
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="periodshift", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def common(cmd, dated=True):
        cmd.add_argument("--tables", required=True, help="folder holding the input tables")
        cmd.add_argument("--out", required=True, help="output folder")
        if dated:
            cmd.add_argument("--as-of", default=None, help="report date, YYYY-MM-DD")
            cmd.add_argument("--days", type=int, default=7, help="period length in days")

    w = sub.add_parser("weekly", help="run the weekly report job")
    common(w)
    w.add_argument("--resume", action="store_true", help="keep outputs a stopped run finished")
    w.add_argument("--stream-counts", default=None,
                   help="output folder of the headline-count stream; its counts are shown "
                        "instead of recounting all history")
    common(sub.add_parser("backfill", help="movement table for every past report date"))
    common(sub.add_parser("triggered", help="one run per scheduler request"), dated=False)
    common(sub.add_parser("load", help="validated load of raw activity"), dated=False)
    r = sub.add_parser("report", help="write one report")
    r.add_argument("name", choices=sorted(_reports()))
    common(r)
    r.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return p


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"periodshift-{args.command}")
    if args.command == "weekly":
        from periodshift.sources.tables import read_activity
        activity = read_activity(spark, args.tables)
        bounds = weekly.report_bounds(activity, args.as_of, args.days)
        headline = None
        if args.stream_counts:
            from periodshift.streaming.reports import headline_counts_view
            headline = headline_counts_view(spark, args.stream_counts)
        paths = report_job.run_weekly_report(spark, activity, bounds, args.out, resume=args.resume,
                                             headline=headline)
        for name, path in paths.items():
            print(f"{name}\t{path}")
    elif args.command == "backfill":
        history.report_backfill_weekly(spark, args.tables, args.out, args.as_of, args.days)
        print(f"movement_history\t{args.out.rstrip('/')}/movement_history")
    elif args.command == "triggered":
        for row in triggered.triggered_report_runs(spark, args.tables, args.out).collect():
            print("\t".join(str(v) for v in row))
    elif args.command == "load":
        for row in load.activity_load_validated(spark, args.tables, args.out).collect():
            print(f"{row['rule']}\t{row['rows']}")
    else:
        fn = _reports()[args.name]
        params = inspect.signature(fn).parameters
        given = (("as_of", args.as_of), ("last_as_of", args.as_of), ("days", args.days))
        kwargs = {k: v for k, v in given if k in params}
        df = fn(spark, args.tables, **kwargs)
        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
        print(f"{args.name}\t{args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
