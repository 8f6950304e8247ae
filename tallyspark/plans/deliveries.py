"""Loads of the landed feed delivery by delivery.

The rows that land within a clock hour are one delivery.  It is loaded in one
piece, or refused whole if one of its rows breaks the target's contract.  A load
takes all deliveries that have landed since the last one.  It settles what each
of them adds from one pass over their rows, however many there are, and appends
everything in one commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions.dates import month_start
from tallyspark.operators.merge import unseen
from tallyspark.plans.landed import COLUMNS, KEY, PARTITION, VALUES
from tallyspark.sources.tables import append_rows, materialize, read_or_empty

DELIVERY = T.StructField("delivery", T.TimestampNTZType())
TARGET = T.StructType([*schemas.LOADED_SALES.fields, DELIVERY, T.StructField(PARTITION, T.DateType())])
LOG = T.StructType([DELIVERY, T.StructField("row_count", T.LongType()), T.StructField("refused", T.BooleanType())])


def hour_of(time: str) -> Column:
    """Start of the clock hour, independent of the session's time zone."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def load_deliveries(spark: SparkSession, landed: DataFrame, path: str, log_path: str) -> None:
    """Load the deliveries of ``landed`` that are later than the last one in the log.

    A delivery is refused if a row lacks a required value or two rows of one sale
    differ.  Of the others, each sale that isn't loaded yet is appended from its
    first delivery.  The log is written last: after a stop before it, the next load
    finds the same deliveries and none of their sales missing or new.
    """
    last = read_or_empty(spark, log_path, LOG).agg(F.max("delivery").alias("last")).first().last
    if last is not None:
        landed = landed.where(F.col("landed_at") >= F.lit(last + dt.timedelta(hours=1)))
    row = F.struct(*VALUES)
    missing = F.greatest(*[F.col(c).isNull() for c in VALUES])
    sales = materialize(landed.groupBy(hour_of("landed_at").alias("delivery"), KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("row"), (F.bool_or(missing) | (F.min(row) != F.max(row))).alias("broken")))
    log = materialize(sales.groupBy("delivery").agg(F.sum("n").alias("row_count"), F.bool_or("broken").alias("refused")))
    accepted = sales.join(log.where(~F.col("refused")), "delivery")
    first = accepted.groupBy(KEY).agg(F.min(F.struct("delivery", "row")).alias("first"))
    first = first.select(KEY, "first.row.*", "first.delivery").withColumn(PARTITION, month_start("sale_date"))
    new = unseen(first, read_or_empty(spark, path, TARGET), [KEY])
    append_rows(new.select(*COLUMNS, "delivery", PARTITION).hint("rebalance", PARTITION), path, [PARTITION])
    append_rows(log.coalesce(1), log_path)


def delivery_report(spark: SparkSession, path: str, log_path: str) -> DataFrame:
    """Each delivery with its rows, whether it was refused, and the sales it added to the target."""
    added = read_or_empty(spark, path, TARGET).groupBy("delivery").agg(F.count(F.lit(1)).alias("rows_appended"))
    return (read_or_empty(spark, log_path, LOG).join(added, "delivery", "left")
            .select("delivery", "row_count", "refused", F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended")))
