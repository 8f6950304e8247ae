"""Declared-schema reads and staged publishes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.sources.tables import (
    ensure_table,
    publish,
    read_or_empty,
    read_table,
    recover_publishes,
    table_exists,
)
from tallyspark.workspace import new_run_dir


def test_read_with_declared_schema(spark, small_dir):
    df = read_table(spark, f"{small_dir}/raw_sales.parquet", schemas.RAW_SALES)
    assert df.schema == schemas.RAW_SALES
    assert df.count() > 0


def test_missing_or_retyped_columns_fail(spark):
    run = new_run_dir(spark, "test_schema_checks")
    spark.createDataFrame([(1, 2)], "sale_id long, customer_id long").write.parquet(f"{run}/a")
    with pytest.raises(ValueError, match="missing column"):
        read_table(spark, f"{run}/a", schemas.RAW_SALES)
    retyped = spark.createDataFrame([], schemas.RAW_SALES).withColumn(
        "quantity", F.col("quantity").cast("long"))
    retyped.write.parquet(f"{run}/b")
    with pytest.raises(ValueError, match="quantity is bigint"):
        read_table(spark, f"{run}/b", schemas.RAW_SALES)


def test_ensure_table_never_touches_existing(spark):
    run = new_run_dir(spark, "test_ensure")
    path = f"{run}/t"
    assert not table_exists(spark, path)
    assert ensure_table(spark, path, schemas.LOAD_CONTROL)
    assert read_or_empty(spark, path, schemas.LOAD_CONTROL).count() == 0
    spark.createDataFrame([("x", None, dt.datetime(2024, 1, 1))], schemas.LOAD_CONTROL) \
        .write.mode("overwrite").parquet(path)
    assert not ensure_table(spark, path, schemas.LOAD_CONTROL)
    assert read_or_empty(spark, path, schemas.LOAD_CONTROL).count() == 1


def test_stopped_publish_is_finished_by_recovery(spark):
    run = new_run_dir(spark, "test_publish")
    path = f"{run}/t"
    schema = T.StructType([T.StructField("k", T.LongType())])
    publish(spark.createDataFrame([(1,), (2,)], schema), path, schema)

    class Stop(Exception):
        pass

    def stop(stage):
        spark.createDataFrame([(9,)], schema).write.mode("overwrite").parquet(path)
        raise Stop()

    with pytest.raises(Stop):
        publish(spark.createDataFrame([(3,), (4,), (5,)], schema), path, schema,
                before_overwrite=stop)
    assert recover_publishes(spark, path, schema) == 1
    assert sorted(r.k for r in read_or_empty(spark, path, schema).collect()) == [3, 4, 5]
    assert recover_publishes(spark, path, schema) == 0
