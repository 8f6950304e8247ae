"""The customer table, kept current from deliveries that arrive in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.sources.tables import publish, read_or_empty, recover_publishes

VALUES = ("name", "signup_ts", "channel")


def newest_customers(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per customer: the stored one, or a delivery that landed later.

    A stored row without a landing time is older than any delivery, and at
    equal times it stays.  One aggregation over both tables decides, so a
    customer delivered very often is combined before the shuffle."""
    rows = (current.withColumn("_stored", F.lit(True))
            .unionByName(deliveries.select(*current.columns).withColumn("_stored", F.lit(False))))
    newest = rows.groupBy("customer_id").agg(F.max(F.struct("landed_at", "_stored", *VALUES)).alias("_row"))
    return newest.select("customer_id", *[F.col(f"_row.{c}").alias(c) for c in (*VALUES, "landed_at")])


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, path: str) -> None:
    """Merge deliveries into the customer table at ``path``; repeating a merge changes nothing."""
    recover_publishes(spark, path, schemas.CUSTOMER_ARRIVALS)
    current = read_or_empty(spark, path, schemas.CUSTOMER_ARRIVALS)
    publish(newest_customers(current, deliveries), path, schemas.CUSTOMER_ARRIVALS)


def customer_history(customers: DataFrame, changes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every record a customer ever had, with the period in which it was valid.

    The customer table holds the oldest records, valid from the beginning
    (``valid_from`` is NULL).  Each delivery replaces the record from its landing
    on, unless nothing in it differs.  Of two deliveries at one time, that of
    ``changes`` counts.  ``valid_to`` is NULL for the latest record."""
    delivered = (changes.select("customer_id", "landed_at", F.lit(1).alias("_first"), *VALUES)
                 .unionByName(arrivals.select("customer_id", "landed_at", F.lit(0).alias("_first"), *VALUES)))
    delivered = delivered.groupBy("customer_id", "landed_at").agg(F.max(F.struct("_first", *VALUES)).alias("_row"))
    record = F.struct(*[F.col(f"_row.{c}").alias(c) for c in VALUES]).alias("record")
    records = (customers.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.struct(*VALUES).alias("record"))
               .unionByName(delivered.select("customer_id", F.col("landed_at").alias("valid_from"), record)))
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag("record").over(in_time)
    changed = records.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("record"))).where("_new")
    return (changed.withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select("customer_id", "valid_from", "valid_to", "record.*"))


def with_valid_record(sales: DataFrame, history: DataFrame, time: str = "sold_at") -> DataFrame:
    """Add to each sale the ``name`` and ``channel`` of its customer's record at that time,
    ``record_from``, when it became valid, and ``customer_known``, whether there is one.

    Records are listed under every month in which they are valid, and sales are
    joined by customer and month.  So the sales of one busy customer are spread over
    as many tasks as there are months, and none of them is sorted.  Times before the
    first delivery and after the last count to those months, which keeps the lists short."""
    def month(c: str) -> Column:
        return F.year(c) * 12 + F.month(c)

    first, last = history.agg(F.min(month("valid_from")), F.max(month("valid_from"))).first()
    first, last = F.lit(first or 0), F.lit(last or 0)
    begins = F.coalesce(month("valid_from"), first)
    ends = F.coalesce(month("valid_to"), last)
    records = history.select(F.col("customer_id").alias("_id"), F.explode(F.sequence(begins, ends)).alias("_month"),
                             "valid_from", "valid_to", F.col("name").alias("_name"), F.col("channel").alias("_channel"))
    at = F.col(time)
    valid = ((F.col("customer_id") == F.col("_id")) & (F.when(at.isNotNull(), F.least(F.greatest(month(time), first), last)) == F.col("_month"))
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
    return sales.join(records, valid, "left").select(
        *sales.columns, F.col("_name").alias("name"), F.col("_channel").alias("channel"),
        F.col("valid_from").alias("record_from"), F.col("_id").isNotNull().alias("customer_known"))
