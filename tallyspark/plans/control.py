"""The load-control table: one stored high-water date per load.

Pipeline names compare exactly -- case and spaces count -- so 'daily_sales'
and 'Daily_Sales' are different loads.  The table holds one row per load, so
reading it whole is bounded by the number of loads, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.dates import EPOCH_WATERMARK
from tallyspark.operators.merge import upsert
from tallyspark.sources.tables import publish, read_or_empty


def read_watermark(control: DataFrame, pipeline: str) -> dt.date:
    """The stored date of ``pipeline``, or 1900-01-01 when the row is missing or NULL."""
    row = (control.where(F.col("pipeline") == F.lit(pipeline))
           .agg(F.coalesce(F.max("last_loaded_date"), F.lit(EPOCH_WATERMARK)).alias("w"))
           .first())
    return row.w


def watermarks(control: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per asked name: its stored date, or 1900-01-01."""
    spark = control.sparkSession
    asked = spark.createDataFrame([(n,) for n in names], "pipeline string")
    return (asked.join(control.select("pipeline", "last_loaded_date"), "pipeline", "left")
            .groupBy("pipeline")
            .agg(F.coalesce(F.max("last_loaded_date"), F.lit(EPOCH_WATERMARK)).alias("watermark")))


def watermark_status(control: DataFrame, pipeline: str) -> DataFrame:
    return control.where(F.col("pipeline") == F.lit(pipeline))


def with_watermarks(control: DataFrame, updates: Sequence[tuple[str, dt.date | None]],
                    now: dt.datetime) -> DataFrame:
    """``control`` with the given loads set to their dates and stamped ``now``;
    missing loads are inserted, all other rows keep every value."""
    spark = control.sparkSession
    names = [p for p, _ in updates]
    if len(set(names)) != len(names):
        raise ValueError(f"a load is named twice in {names}")
    new = spark.createDataFrame([(p, d, now) for p, d in updates], schemas.LOAD_CONTROL)
    return upsert(control, new, ["pipeline"])


def write_watermarks(spark: SparkSession, control_path: str,
                     updates: Sequence[tuple[str, dt.date | None]], now: dt.datetime) -> None:
    """Update or insert the watermarks of ``updates`` and write the control table
    back whole through a staged publish."""
    current = read_or_empty(spark, control_path, schemas.LOAD_CONTROL)
    publish(with_watermarks(current, updates, now), control_path, schemas.LOAD_CONTROL)



# Expected-result SQL (DuckDB) for the control-table reads.
WATERMARK_STATUS_SQL = """
SELECT pipeline, last_loaded_date, updated_at FROM load_control WHERE pipeline = 'daily_sales'
"""

READ_WATERMARK_SQL = """
SELECT n.pipeline, coalesce(max(c.last_loaded_date), DATE '1900-01-01') AS watermark
FROM (VALUES ('daily_sales'), ('DAILY_SALES'), ('monthly_revenue'), ('daily_sales_backfill'),
             ('no_such_load')) n(pipeline)
LEFT JOIN load_control c ON c.pipeline = n.pipeline
GROUP BY n.pipeline
"""
