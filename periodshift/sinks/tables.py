"""Report table writes with explicit write modes.

Modes:

* ``append`` - add the rows to the target;
* ``truncate`` (or ``overwrite``) - replace the target's contents;
* ``write_if_empty`` - write only into an absent or empty target, else fail.

A missing mode is an error, checked before anything runs. Empty input
writes nothing and leaves the target as it was, even under ``truncate``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from periodshift.session import work_dir

_SPARK_MODES = {"append": "append", "truncate": "overwrite", "overwrite": "overwrite",
                "write_if_empty": "overwrite"}


class TargetNotEmptyError(RuntimeError):
    """Raised when ``write_if_empty`` finds rows in the target."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, converting each one.

    A non-NULL value that does not convert fails the query, whatever the
    session's ANSI setting.
    """
    cols = []
    for field in schema.fields:
        source = F.col(field.name)
        converted = source.try_cast(field.dataType)
        bad = source.isNotNull() & converted.isNull()
        message = F.concat(F.lit(f"value of {field.name} does not convert to "
                                 f"{field.dataType.simpleString()}: "),
                           source.cast("string"))
        cols.append(F.when(bad, F.raise_error(message)).otherwise(converted).alias(field.name))
    return df.select(*cols)


def read_existing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing is there."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def read_existing_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The catalog table ``name``, or None when it does not exist."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def write_table(df: DataFrame, path: str, mode: str | None, schema: StructType | None = None,
                fmt: str = "parquet", partition_by: list[str] | None = None,
                catalog_table: bool = False) -> bool:
    """Write ``df`` to ``path`` under ``mode``; return whether rows were written.

    With ``catalog_table`` the target is a table name in the session catalog
    instead of a folder.
    """
    if mode is None:
        raise ValueError("a write mode is required: append, truncate or write_if_empty")
    if mode not in _SPARK_MODES:
        raise ValueError(f"unknown write mode: {mode}")
    if schema is not None:
        df = conform_to_schema(df, schema)
    spark = df.sparkSession
    # Spark empties an overwritten target before it computes the new rows. They
    # are computed first, so a value that does not convert leaves the target whole.
    staged = f"{work_dir(spark, 'staged-table')}/rows"
    df.write.parquet(staged)
    df = spark.read.schema(df.schema).parquet(staged)
    if df.isEmpty():
        return False
    if mode == "write_if_empty":
        existing = (read_existing_table(spark, path) if catalog_table
                    else read_existing(spark, path, fmt))
        if existing is not None and not existing.isEmpty():
            raise TargetNotEmptyError(f"target already holds rows: {path}")
    writer = df.write.mode(_SPARK_MODES[mode]).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if catalog_table:
        writer.saveAsTable(path)
    else:
        writer.save(path)
    return True
