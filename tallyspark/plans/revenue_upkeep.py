"""Monthly revenue per customer, kept current as late and corrected sales land.

The stored table is dealt over parts by customer.  A run adds up the newly landed
sales by customer and month, reads the stored months of those customers only, and
writes the rows whose values change, with the running totals after them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions.money import ratio_to_cents, sum_money
from tallyspark.operators.partitioned import matched, upsert_partitioned
from tallyspark.operators.relational import running_total
from tallyspark.plans.models import monthly_revenue_metrics, stage_sales
from tallyspark.sources.tables import materialize, read_or_empty, recover_publishes

#: Parts of the stored table; a run rewrites those that hold a customer with new sales.
PARTS = 32
METRICS = ["revenue", "sale_count", "avg_ticket", "cumulative_revenue"]
KEY = ["customer_id", "month"]
TABLE = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("revenue", schemas.SUM_MONEY), T.StructField("sale_count", T.LongType()),
    T.StructField("avg_ticket", T.DecimalType(14, 2)), T.StructField("cumulative_revenue", schemas.SUM_MONEY),
    T.StructField("updated_at", T.TimestampNTZType()), T.StructField("part", T.IntegerType())])


def add_landed_sales(spark: SparkSession, raw_sales: DataFrame, path: str, now: dt.datetime) -> int:
    """Bring the sales landed since the last run, and before ``now``, into the table at ``path``.

    The last run is the latest ``updated_at`` of the table: every new sale changes a
    count, so it moves with the data in one publish, and a run repeated after a stop
    adds no sale twice.  Returns the number of rows that were added or changed.
    """
    recover_publishes(spark, path, TABLE, ["part"])
    stored = read_or_empty(spark, path, TABLE)
    last = stored.agg(F.max("updated_at").alias("last")).first().last
    new = raw_sales.where(F.col("ingested_at") < F.lit(now))
    if last is not None:
        new = new.where(F.col("ingested_at") >= F.lit(last))
    part = F.pmod(F.hash("customer_id"), F.lit(PARTS)).alias("part")
    added = materialize(monthly_revenue_metrics(stage_sales(new)).select(*KEY, "revenue", "sale_count", part))

    parts = [r.part for r in added.select("part").distinct().collect()]
    before = matched(stored.where(F.col("part").isin(parts)), added.select("customer_id").distinct(), ["customer_id"])
    old = F.struct(*METRICS, "updated_at").alias("old")
    both = (before.select(*KEY, "revenue", "sale_count", "part", old)
            .unionByName(added.withColumn("old", F.lit(None).cast(before.select(old).schema[0].dataType))))
    months = (both.groupBy(*KEY, "part").agg(sum_money("revenue").alias("revenue"), F.sum("sale_count").alias("sale_count"), F.max("old").alias("old"))
              .withColumn("avg_ticket", ratio_to_cents("revenue", "sale_count")))
    months = running_total(months, ["customer_id"], [F.col("month").asc_nulls_first()], "revenue", "cumulative_revenue")
    changed = months.where(~F.struct(*METRICS).eqNullSafe(F.struct(*[F.col(f"old.{c}").alias(c) for c in METRICS])))
    stamped = changed.withColumn("updated_at", F.lit(now).cast("timestamp_ntz"))
    return upsert_partitioned(spark, materialize(stamped), path, TABLE, KEY, "part")
