"""Streaming loads of the raw and landed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions.dates import month_start
from tallyspark.functions.money import exact_product, sum_money
from tallyspark.operators.dedup import latest_per_key
from tallyspark.operators.partitioned import upsert_partitioned
from tallyspark.plans import landed as L
from tallyspark.plans.models import stage_sales
from tallyspark.sources.tables import (
    materialize,
    publish,
    read_or_empty,
    recover_publishes,
    snapshot_scope,
    table_exists,
)
from tallyspark.operators.merge import upsert

DAILY_TOTALS = T.StructType(schemas.DAILY_SALES.fields[:3])
MONTHLY_REVENUE = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("revenue", schemas.SUM_MONEY),
])
LATEST_SALES = T.StructType(L.TARGET_SCHEMA.fields + [T.StructField("landed_at", T.TimestampNTZType())])


def read_landing(spark: SparkSession, folder: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _run(df_writer, checkpoint: str) -> None:
    """Process everything that has landed, then stop (a scheduled run)."""
    q = (df_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def event_day(date_col) -> F.Column:
    """Midnight UTC of a date as an event time, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400)


def daily_totals_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        lateness_days: int = 1) -> None:
    """Daily totals of raw sales read in landing order, upserted into ``target``.

    Rows without a sale time are dropped.  The event time is the midnight of
    the sale day.  Spark treats a row whose event time is at or below the
    watermark as late, so the watermark trails the latest day by
    ``lateness_days + 1`` days: a row dated on or after the latest day minus
    ``lateness_days`` is always counted, and a day's state is closed (and
    its rows dropped) only once it is older than that.  Update mode emits
    each changed day's full totals, so each micro-batch replaces those days.
    """
    raw = read_landing(spark, landing, schemas.RAW_SALES)
    day = F.to_date("sold_at")
    totals = (raw.where(F.col("sold_at").isNotNull())
              .withColumn("event_day", event_day(day))
              .withWatermark("event_day", f"{lateness_days + 1} days")
              .groupBy("event_day", day.alias("sale_date"))
              .agg(F.sum(exact_product("quantity", "unit_price")).cast("decimal(18,2)")
                   .alias("total_amount"),
                   F.count(F.lit(1)).alias("sale_count")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        recover_publishes(spark, target, DAILY_TOTALS)
        days = batch.select(*DAILY_TOTALS.fieldNames())
        current = read_or_empty(spark, target, DAILY_TOTALS)
        publish(upsert(current, days, ["sale_date"]), target, DAILY_TOTALS)

    _run(totals.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def monthly_revenue_stream(spark: SparkSession, landing: str, target: str,
                           checkpoint: str) -> None:
    """Monthly revenue per customer kept current from raw sales read as a stream.

    Rows are staged one by one exactly as in the batch model; nothing is
    dropped for being late, so the state keeps one running sum per
    customer-month.  Each micro-batch replaces the changed groups in a
    month-partitioned target, NULL customers and months included.
    """
    raw = read_landing(spark, landing, schemas.RAW_SALES)
    staged = stage_sales(raw)
    groups = (staged.groupBy("customer_id", month_start("sale_date").alias("month"))
              .agg(sum_money("amount").alias("revenue")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        with snapshot_scope(spark):
            upsert_partitioned(spark, materialize(batch), target, MONTHLY_REVENUE, ["customer_id", "month"],
                               "month")

    _run(groups.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def _valid() -> F.Column:
    """All required values of a landed row are present."""
    cond = F.lit(True)
    for c in L.VALUES:
        cond = cond & F.col(c).isNotNull()
    return cond


def upsert_by_id_stream(spark: SparkSession, landing: str, target: str,
                        checkpoint: str) -> None:
    """Keep the loaded-sales target current from the landed feed as a stream:
    the latest valid delivery of each sale id wins, whatever the batch cuts.

    The target keeps each row's ``landed_at`` so that a later batch replaces a
    row only with a delivery that landed at the same time or later."""
    feed = read_landing(spark, landing, schemas.LANDED_SALES)

    def merge(batch: DataFrame, batch_id: int) -> None:
        recover_publishes(spark, target, LATEST_SALES, [L.PARTITION])
        valid = batch.where(_valid())
        newest = latest_per_key(valid, L.KEY, "landed_at", L.VALUES).rows
        current = read_or_empty(spark, target, LATEST_SALES).select(
            L.KEY, F.col("landed_at").alias("_cur"))
        winners = (newest.join(current, L.KEY, "left")
                   .where(F.col("_cur").isNull() | (F.col("landed_at") >= F.col("_cur")))
                   .withColumn(L.PARTITION, month_start("sale_date")))
        with snapshot_scope(spark):
            upsert_partitioned(spark, materialize(winners), target, LATEST_SALES, [L.KEY], L.PARTITION)

    _run(feed.writeStream.foreachBatch(merge), checkpoint)


def quarantine_stream(spark: SparkSession, landing: str, clean_dir: str, quarantine_dir: str,
                      checkpoint: str) -> None:
    """Split the landed feed into clean rows and rows missing a required value.

    Each micro-batch writes its two parts into folders named by batch id with
    overwrite, so a replayed batch rewrites exactly its own output."""
    feed = read_landing(spark, landing, schemas.LANDED_SALES)

    def split(batch: DataFrame, batch_id: int) -> None:
        ok = _valid()
        batch.where(ok).write.mode("overwrite").parquet(f"{clean_dir}/batch_id={batch_id}")
        batch.where(~ok).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    _run(feed.writeStream.foreachBatch(split), checkpoint)


def append_stream(spark: SparkSession, landing: str, target: str, checkpoint: str) -> None:
    """The overlap append as a stream: each micro-batch takes the latest
    delivery of every id it carries and, where that delivery has all required
    values, appends it if the id is not loaded yet and is dated on or after
    the target's latest date.  An id that did not land in a batch cannot
    change its outcome, so each batch only needs its own rows.  The latest date
    is stored per batch before anything is written: a replayed batch uses it
    again, skips the ids already loaded and adds the rest."""
    feed = read_landing(spark, landing, schemas.LANDED_SALES)

    def load(batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, L.KEY, "landed_at", L.VALUES).rows
        tried = f"{target.rstrip('/')}__batches/{batch_id}"
        if not table_exists(spark, tried):
            L.recover_publishes(spark, target, L.TARGET_SCHEMA, [L.PARTITION])
            latest = L.stored_watermark(spark, target)
            spark.createDataFrame([(latest,)], "latest date").write.mode("overwrite").parquet(tried)
        latest = spark.read.parquet(tried).first().latest
        L.append_overlap(spark, newest.where(_valid()).select(*L.COLUMNS), target, latest)

    _run(feed.writeStream.foreachBatch(load), checkpoint)


def drop_resends_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, days: int = 7) -> None:
    """Pass on the landed feed without the copies that were sent again within ``days``.

    Rows are copies if all their values but the landing time are equal, NULLs
    included.  The state forgets a row once the feed, read in landing order, is that
    much further on.  The file sink lists the files of each finished batch, so a batch
    replayed after a stop isn't read twice."""
    feed = read_landing(spark, landing, schemas.LANDED_SALES)
    # The landing time as a UTC instant, independent of the session zone.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("landed_at"))
    once = (feed.withColumn("landed", F.timestamp_micros(micros)).withWatermark("landed", f"{days} days")
            .dropDuplicatesWithinWatermark([L.KEY, *L.VALUES]).drop("landed"))
    _run(once.writeStream.format("parquet").option("path", target), checkpoint)


def read_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by ``quarantine_stream`` to one of its folders."""
    return read_or_empty(spark, folder, schemas.LANDED_SALES).select(
        *schemas.LANDED_SALES.fieldNames())


def read_daily_totals(spark: SparkSession, target: str) -> DataFrame:
    return read_or_empty(spark, target, DAILY_TOTALS)


def read_monthly_revenue(spark: SparkSession, target: str) -> DataFrame:
    return read_or_empty(spark, target, MONTHLY_REVENUE).select(*MONTHLY_REVENUE.fieldNames())


def read_latest_sales(spark: SparkSession, target: str) -> DataFrame:
    return read_or_empty(spark, target, LATEST_SALES).select(*L.COLUMNS)
