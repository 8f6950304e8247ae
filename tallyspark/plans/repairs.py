"""Repair of an append target that a far-future sale date has blocked.

Appends only take sales dated on or after the target's latest date.  One mistyped
year therefore keeps out all later sales, and late ones are missed anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.operators.dedup import latest_per_key
from tallyspark.operators.merge import unseen
from tallyspark.operators.partitioned import delete_partitioned
from tallyspark.plans import landed as L
from tallyspark.sources.tables import append_rows, materialize, read_or_empty, recover_publishes

RECOVERED = T.StructType([schemas.LOADED_SALES[L.KEY]])


def future_path(path: str) -> str:
    """Where repairs of the target at ``path`` put the sales dated in the future."""
    return path.rstrip("/") + "__future"


def recovered_path(path: str) -> str:
    """Where repairs of the target at ``path`` list the ids of the sales that they appended."""
    return path.rstrip("/") + "__recovered"


def repair_blocked_append(spark: SparkSession, landed: DataFrame, path: str, today: dt.date) -> int:
    """Set aside the target's sales dated after ``today`` and append every sale that it lacks.

    The latest complete delivery of each sale counts.  Sales that stay keep their
    stored values, and only the months that held future sales are rewritten.  Each step
    skips what an earlier, stopped repair has done.  Returns the number of sales appended."""
    recover_publishes(spark, path, L.TARGET_SCHEMA, [L.PARTITION])
    future = F.col("sale_date") > F.lit(today)
    in_future_months = future & (F.col(L.PARTITION) >= F.lit(today.replace(day=1)))
    wrong = read_or_empty(spark, path, L.TARGET_SCHEMA).where(in_future_months).select(*L.COLUMNS)
    append_rows(unseen(wrong, read_or_empty(spark, future_path(path), schemas.LOADED_SALES), L.COLUMNS), future_path(path))
    delete_partitioned(spark, in_future_months, path, L.TARGET_SCHEMA, L.PARTITION)

    source = latest_per_key(landed.where(L.COMPLETE), L.KEY, "landed_at", L.VALUES).rows.where(~future)
    # The source is about as large as the target, so one plain anti-join serves both best.
    missing = materialize(source.join(L.read_target(spark, path).select(L.KEY), L.KEY, "left_anti").select(*L.COLUMNS))
    listed = read_or_empty(spark, recovered_path(path), RECOVERED)
    append_rows(unseen(missing.select(L.KEY), listed, [L.KEY]), recovered_path(path))
    return append_rows(L.with_partition(missing).hint("rebalance", L.PARTITION), path, [L.PARTITION])["rows"]


def repaired_sales(spark: SparkSession, path: str) -> DataFrame:
    """The target's sales with ``recovered``, whether a repair appended them."""
    listed = read_or_empty(spark, recovered_path(path), RECOVERED).withColumn("recovered", F.lit(True))
    return L.read_target(spark, path).join(listed, L.KEY, "left").select(*L.COLUMNS, F.coalesce("recovered", F.lit(False)).alias("recovered"))
