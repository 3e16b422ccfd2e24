"""Period-over-period productivity reporting on Spark.

The library turns a dated activity fact table into a week-on-week report:
per-group metrics for the current and previous period, each metric's
relative change, the groups with nothing to compare, the top and bottom
movers per metric, and the tables, CSV snapshots and per-metric exports
that carry the report. Every step is a lazy DataFrame transformation built
from Spark's own operators, so Catalyst prunes columns, pushes the period
filters into the Parquet scan and plans the shuffles.

Layout:

* ``functions`` - column expressions (metrics, relative change, rounding,
  dates, the address rule).
* ``operators`` - ``DataFrame -> DataFrame`` steps (period summaries,
  movements, movers, data-quality checks, history).
* ``sources`` / ``sinks`` - reading the inputs under declared schemas and
  writing report tables with explicit write modes.
* ``plans`` - whole reports and jobs, each taking a SparkSession and a
  folder of input tables.
* ``streaming`` - the same reports kept current from a stream of files.
* ``cli`` - the command line for scheduled runs (``python -m periodshift``).
"""

__version__ = "0.1.0"
