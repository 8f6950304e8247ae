"""Distinct buyers of any period, estimated from a small summary of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.dates import to_day
from tallyspark.sources.tables import publish, read_or_empty, recover_publishes

#: Each summary has two to this power of registers of a byte; its standard error is about 0.8 %.
REGISTERS_LOG2 = 14
SUMMARIES = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("buyers", T.BinaryType())])


def add_day_summaries(spark: SparkSession, raw_sales: DataFrame, path: str) -> None:
    """Merge the buyers of ``raw_sales`` into the summaries at ``path``, one for each day.

    Sales that are merged twice change nothing, so a stopped run can be repeated.
    Days whose sales have no customer get an empty summary; undated sales count nowhere."""
    recover_publishes(spark, path, SUMMARIES)
    new = (raw_sales.where(F.col("sold_at").isNotNull()).groupBy(to_day("sold_at").alias("sale_date"))
           .agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS_LOG2)).alias("buyers")))
    both = read_or_empty(spark, path, SUMMARIES).unionByName(new)
    publish(both.groupBy("sale_date").agg(F.hll_union_agg("buyers").alias("buyers")), path, SUMMARIES)


def buyers_by_day(summaries: DataFrame, days: int = 90) -> DataFrame:
    """For each day, the buyers of the ``days`` before it and itself, and of all days up to it.

    The windows have one row for each calendar day, however many sales there are."""
    order = Window.orderBy(F.unix_date("sale_date"))

    def buyers(window) -> F.Column:
        return F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window))

    return summaries.select("sale_date", buyers(order.rangeBetween(-days, 0)).alias(f"buyers_{days}d"),
                            buyers(order.rangeBetween(Window.unboundedPreceding, 0)).alias("buyers_to_date"))
