"""Write modes, schema conversion and CSV round trips."""

import uuid

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from periodshift.session import ensure_checkpoint_dir
from periodshift.sinks.tables import TargetNotEmptyError, write_table


@pytest.fixture()
def folder(spark):
    return f"{ensure_checkpoint_dir(spark)}/sink-test-{uuid.uuid4().hex[:10]}"


def test_missing_mode_is_an_error_and_writes_nothing(spark, folder):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        write_table(df, folder, None)
    with pytest.raises(Exception):
        spark.read.parquet(folder).count()


def test_truncate_replaces_and_empty_input_keeps_old_rows(spark, folder):
    assert write_table(spark.createDataFrame([(1,), (2,)], "x int"), folder, "truncate")
    assert write_table(spark.createDataFrame([(3,)], "x int"), folder, "truncate")
    assert [r.x for r in spark.read.parquet(folder).collect()] == [3]
    assert not write_table(spark.createDataFrame([], "x int"), folder, "truncate")
    assert [r.x for r in spark.read.parquet(folder).collect()] == [3]


def test_append_repeats_rows(spark, folder):
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, folder, "append")
    write_table(df, folder, "append")
    assert spark.read.parquet(folder).count() == 2


def test_write_if_empty(spark, folder):
    df = spark.createDataFrame([(1,)], "x int")
    assert write_table(df, folder, "write_if_empty")
    with pytest.raises(TargetNotEmptyError):
        write_table(spark.createDataFrame([(5,)], "x int"), folder, "write_if_empty")
    assert [r.x for r in spark.read.parquet(folder).collect()] == [1]


def test_declared_schema_converts_and_fails_on_bad_values(spark, folder):
    schema = StructType([StructField("b", StringType()), StructField("a", IntegerType())])
    ok = spark.createDataFrame([(7, "x")], "a bigint, b string")
    write_table(ok, folder, "truncate", schema)
    back = spark.read.parquet(folder)
    assert back.schema == schema and back.first() == ("x", 7)
    too_big = spark.createDataFrame([(2 ** 40, "y")], "a bigint, b string")
    with pytest.raises(Exception):
        write_table(too_big, folder + "-2", "truncate", schema)


def test_catalog_table_modes(spark):
    name = f"movement_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert write_table(df, name, "write_if_empty", catalog_table=True)
    with pytest.raises(TargetNotEmptyError):
        write_table(df, name, "write_if_empty", catalog_table=True)
    assert write_table(spark.createDataFrame([(3,)], "x int"), name, "truncate", catalog_table=True)
    assert not write_table(spark.createDataFrame([], "x int"), name, "truncate", catalog_table=True)
    write_table(df, name, "append", catalog_table=True)
    assert sorted(r.x for r in spark.table(name).collect()) == [1, 2, 3]
