"""Day-by-day replay of the landed feed through the overlap append load.

A backfill runs the overlap append once per landing day d, each run seeing the
feed as it stood at the end of d.  An id's clean row can only change on a day
when one of its rows lands, and the watermark never decreases, so an id that
a run rejects (dated before the watermark) stays rejected until a new row of
it lands.  Each run therefore only has to consider the ids landed that day,
at their latest delivery of that day: their *daily versions*.

The watermark of a run depends on what earlier runs loaded, and what it loads
depends on its watermark.  The replay starts from the latest valid date of all
earlier days, finds each id's first version dated on or after the watermark of
its day, and derives the watermarks anew from those rows.  Each round settles at
least one more day, so the watermarks soon stop changing, mostly in the first
round; they and the rows are then those of one run per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import EPOCH_WATERMARK
from tallyspark.operators.contracts import enforce
from tallyspark.operators.dedup import latest_per_key
from tallyspark.plans import landed as L
from tallyspark.sources.tables import materialize, publish, recover_publishes

REPORT_SCHEMA = "run_date date, watermark date, rows_written bigint"


def daily_versions(landed: DataFrame) -> DataFrame:
    """Per landing day and id, the latest delivery of that day, with a flag
    telling whether it has every required value."""
    day = landed.withColumn("run_date", F.to_date("landed_at"))
    latest = latest_per_key(day, ["run_date", L.KEY], "landed_at", L.VALUES)
    enforce(latest.conflicts, "landed feed: different rows share an id's latest landing time")
    valid = F.col(L.VALUES[0]).isNotNull()
    for c in L.VALUES[1:]:
        valid = valid & F.col(c).isNotNull()
    return latest.rows.withColumn("valid", valid)


def run_watermarks(latest: dict[dt.date, dt.date | None]) -> dict[dt.date, dt.date]:
    """The watermark each landing day's run reads, from the latest date loaded on every day."""
    marks, reached = {}, EPOCH_WATERMARK
    for day in sorted(latest):
        marks[day] = reached
        reached = max(reached, latest[day] or reached)
    return marks


def loaded_rows(versions: DataFrame, marks: dict[dt.date, dt.date]) -> DataFrame:
    """The first version of each id that is valid and not dated before its day's watermark."""
    # One row per landing day: bounded by the calendar, safe to broadcast.
    by_day = versions.sparkSession.createDataFrame(list(marks.items()), "run_date date, watermark date")
    found = versions.where("valid").join(F.broadcast(by_day), "run_date").where("sale_date >= watermark")
    first = found.groupBy(L.KEY).agg(F.min(F.struct("run_date", *L.VALUES)).alias("_f"))
    return first.select(L.KEY, "_f.*")


def backfill_by_day(spark: SparkSession, landed: DataFrame, path: str,
                    report_path: str) -> DataFrame:
    """Rebuild the target at ``path`` as one overlap-append run per landing day
    would from an empty start, and write the per-run load report to ``report_path``.

    A feed in which different deliveries of an id share its latest landing
    time on some day is refused before anything is written.  Repeating the
    replay gives the same target and report.  Returns the report."""
    recover_publishes(spark, path, L.TARGET_SCHEMA, [L.PARTITION])
    versions = materialize(daily_versions(landed))
    dates = versions.groupBy("run_date").agg(F.max(F.when(F.col("valid"), F.col("sale_date"))).alias("latest"))
    settled, marks = run_watermarks({r.run_date: r.latest for r in dates.collect()}), None
    while marks != settled:
        marks = settled
        rows = loaded_rows(versions, marks)
        runs = {r.run_date: r for r in rows.groupBy("run_date").agg(
            F.max("sale_date").alias("latest"), F.count(F.lit(1)).alias("written")).collect()}
        settled = run_watermarks({day: runs[day].latest if day in runs else None for day in marks})
    publish(L.with_partition(rows).hint("rebalance", L.PARTITION), path, L.TARGET_SCHEMA, [L.PARTITION])
    report = [(day, mark, runs[day].written if day in runs else 0) for day, mark in marks.items()]
    spark.createDataFrame(report, REPORT_SCHEMA).write.mode("overwrite").parquet(report_path)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path)
