"""Corrected sales merged into the loaded ones, with the daily totals kept right.

A correction may move a sale to another day, so both days change.  The totals
of those days are computed from the merged sales and published before the sales
themselves: a run that stops in between finds the same corrections still to
apply, and repeats both steps with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.operators.merge import upsert
from tallyspark.operators.partitioned import matched, upsert_partitioned
from tallyspark.plans import landed as L
from tallyspark.sources.tables import materialize, publish, read_or_empty, recover_publishes, replace_rows

DAY_TOTALS = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("total_amount", schemas.DAY_TOTAL),
    T.StructField("sale_count", T.LongType()),
    T.StructField("changed", T.BooleanType()),
])


def complete_sales(rows: DataFrame, set_aside_path: str, rank: Sequence[str] = ("landed_at",)) -> DataFrame:
    """The latest complete delivery of each sale; rows that lack a required
    value are written to ``set_aside_path``.

    ``rank`` names the columns that decide which delivery is the latest.  Different
    rows that tie there are ranked by sale date, then amount, customer and product,
    the largest first."""
    replace_rows(rows.where(f"NOT ({L.COMPLETE})"), set_aside_path)
    latest = rows.where(L.COMPLETE).groupBy(L.KEY).agg(
        F.max(F.struct(*rank, "sale_date", "amount", "customer_id", "product_id")).alias("_row"))
    return latest.select(L.KEY, *[F.col(f"_row.{c}").alias(c) for c in L.VALUES])


def _day_totals(sales: DataFrame, changed: bool) -> DataFrame:
    return sales.groupBy("sale_date").agg(
        F.sum("amount").cast(schemas.DAY_TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("sale_count"), F.lit(changed).alias("changed"))


def load_sales(spark: SparkSession, landed: DataFrame, path: str, totals_path: str) -> None:
    """Fill the sales table and its daily totals from the landed feed."""
    sales = L.with_partition(complete_sales(landed, L.quarantine_path(path)))
    publish(sales.hint("rebalance", L.PARTITION), path, L.TARGET_SCHEMA, [L.PARTITION])
    publish(_day_totals(L.read_target(spark, path), False), totals_path, DAY_TOTALS)


def apply_corrections(spark: SparkSession, corrections: DataFrame, path: str, totals_path: str) -> int:
    """Replace or insert the corrected sales and bring the daily totals up to date.

    ``changed`` marks the days on which the merge altered, added or removed a
    sale; a day left without sales disappears.  Only the months of those days
    are read again.  Returns the number of sales that changed."""
    recover_publishes(spark, path, L.TARGET_SCHEMA, [L.PARTITION])
    recover_publishes(spark, totals_path, DAY_TOTALS)
    new = materialize(complete_sales(corrections, L.quarantine_path(f"{path}__corrections")))
    old = matched(L.read_target(spark, path), new, [L.KEY]).select(
        F.col(L.KEY).alias("_id"), F.struct(*L.VALUES).alias("_old"))
    differs = ~F.struct(*L.VALUES).eqNullSafe(F.col("_old"))
    changed = materialize(new.join(old, F.col(L.KEY).eqNullSafe(F.col("_id")), "left").where(differs)
                          .select(*L.COLUMNS, F.col("_old.sale_date").alias("_old_date")))
    # Days are bounded by the calendar.
    moved = changed.select(F.explode(F.array("sale_date", "_old_date")).alias("day")).where("day is not null")
    days = [r.day for r in moved.distinct().collect()]
    if not days:
        return 0
    months = sorted({day.replace(day=1) for day in days})
    stored = read_or_empty(spark, path, L.TARGET_SCHEMA).where(F.col(L.PARTITION).isin(months)).select(*L.COLUMNS)
    merged = upsert(stored, changed, [L.KEY], null_safe=True).where(F.col("sale_date").isin(days))
    others = read_or_empty(spark, totals_path, DAY_TOTALS).where(~F.col("sale_date").isin(days))
    publish(others.withColumn("changed", F.lit(False)).unionByName(_day_totals(merged, True)), totals_path, DAY_TOTALS)
    return upsert_partitioned(spark, L.with_partition(changed), path, L.TARGET_SCHEMA, [L.KEY], L.PARTITION)
