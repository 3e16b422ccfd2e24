"""Report tables that readers find by name and never see half written.

The new contents are written whole into a folder of their own. Publishing then
moves the name to that folder in one change of the catalog. Whoever reads by name
gets all of the old or all of the new rows, and who began on the old folder can
finish there. Old folders are kept; remove them when no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stage_contents(df: DataFrame, folder: str) -> str | None:
    """Write new contents under ``folder``; returns their path, None if there are no rows."""
    path = f"{folder.rstrip('/')}/contents-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return None if df.sparkSession.read.parquet(path).isEmpty() else path


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Let the table ``name`` show the contents at ``path`` from now on."""
    contents = spark.read.parquet(path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=contents.schema)
        return
    held = [(f.name, f.dataType) for f in spark.table(name).schema]
    if held != [(f.name, f.dataType) for f in contents.schema]:
        raise ValueError(f"the new contents of {name} have other columns than the old ones")
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def replace_published(df: DataFrame, name: str, folder: str) -> bool:
    """Replace the contents of a published table; False if there was nothing to write.

    A write that fails, or has no rows, leaves the old contents published.
    """
    path = stage_contents(df, folder)
    if path is not None:
        publish(df.sparkSession, name, path)
    return path is not None
