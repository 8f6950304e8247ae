"""The daily sales rollup: full refresh, watermark-driven incremental, range
reprocessing and the mode-selecting entry point.

The rollup has one row per calendar day, so it is rewritten whole on every
load through a staged publish; the raw scan behind it is what scales, and
the incremental only reads raw rows from one day before its watermark (the
bound reaches the Parquet scan as a pushed filter).

Order of every load: finish any publish a stopped run left behind, validate,
stage the new rollup, publish it, and only then move the watermark.  A stop
anywhere before the watermark write repeats an idempotent load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.contracts import enforce
from tallyspark.functions.dates import to_day
from tallyspark.functions.money import exact_product
from tallyspark.operators.merge import stamp_audit, upsert
from tallyspark.plans import control
from tallyspark.plans.checks import validate_raw_sales
from tallyspark.plans.models import daily_totals
from tallyspark.sources.tables import (
    ensure_table,
    materialize,
    materialize_observed,
    publish,
    read_or_empty,
    recover_publishes,
    replace_rows,
)

DAILY = schemas.DAILY_SALES
CONTROL = schemas.LOAD_CONTROL
MODES = ("full", "incremental")


def _recover(spark: SparkSession, daily_path: str, control_path: str) -> None:
    recover_publishes(spark, daily_path, DAILY)
    recover_publishes(spark, control_path, CONTROL)


def _stamped(totals: DataFrame, now: dt.datetime) -> DataFrame:
    return stamp_audit(totals, "last_loaded_at", now)


def daily_full_refresh(spark: SparkSession, raw_sales: DataFrame, daily_path: str,
                       control_path: str, now: dt.datetime,
                       pipeline: str = "daily_sales", whole_contract: bool = False) -> dict:
    """Rebuild every day from the raw sales and set the watermark to the latest.

    A raw row without a sale time has no day, which is the rollup's key, so
    the load then fails before writing anything.  The raw table is scanned
    once: the per-day totals (NULL day included) are written to a snapshot
    of one row per day, which is checked and then published through a stage,
    so that after a stop the next load finds the old days or all new ones.
    With ``whole_contract`` raw sales that break any rule of their declared
    contract are refused first.  Returns the row count and latest day written."""
    _recover(spark, daily_path, control_path)
    if whole_contract:
        enforce(validate_raw_sales(raw_sales), "raw sales")
    totals = materialize(_stamped(daily_totals(raw_sales), now))
    enforce(totals.where(F.col("sale_date").isNull()).select("sale_count"),
            "daily full refresh: sales without a sale time")
    out = publish(totals, daily_path, DAILY, metrics={"max_date": F.max("sale_date")})
    control.write_watermarks(spark, control_path, [(pipeline, out.get("max_date"))], now)
    return out


def daily_full_refresh_quarantine(spark: SparkSession, raw_sales: DataFrame, daily_path: str,
                                  control_path: str, quarantine_path: str, now: dt.datetime,
                                  pipeline: str = "daily_sales") -> dict:
    """Full rebuild that sets rows without a sale time aside, unchanged, in a
    quarantine table instead of failing."""
    _recover(spark, daily_path, control_path)
    quarantined = replace_rows(raw_sales.where(F.col("sold_at").isNull()), quarantine_path)["rows"]
    dated = raw_sales.where(F.col("sold_at").isNotNull())
    out = publish(_stamped(daily_totals(dated), now), daily_path, DAILY,
                  metrics={"max_date": F.max("sale_date")})
    control.write_watermarks(spark, control_path, [(pipeline, out.get("max_date"))], now)
    out["quarantined"] = quarantined
    return out


def _upsert_days(spark: SparkSession, batch: DataFrame, daily_path: str,
                 before_overwrite=None) -> None:
    current = read_or_empty(spark, daily_path, DAILY)
    publish(upsert(current, batch, ["sale_date"]), daily_path, DAILY,
            before_overwrite=before_overwrite)


def daily_incremental(spark: SparkSession, raw_sales: DataFrame, daily_path: str,
                      control_path: str, now: dt.datetime, pipeline: str = "daily_sales",
                      overlap_days: int = 1, before_overwrite=None) -> dict:
    """Recompute whole days from ``watermark - overlap_days`` on and upsert them.

    Each batch day replaces its row (never adds to it) and is stamped ``now``;
    no day is deleted.  The watermark moves to the batch's latest date, or
    stays when the batch is empty.  Returns the batch size and dates."""
    _recover(spark, daily_path, control_path)
    ctl = read_or_empty(spark, control_path, CONTROL)
    w = control.read_watermark(ctl, pipeline)
    since = w - dt.timedelta(days=overlap_days)
    batch, stats = materialize_observed(_stamped(daily_totals(raw_sales, since=since), now),
                                        {"max_date": F.max("sale_date")})
    _upsert_days(spark, batch, daily_path, before_overwrite)
    if stats["rows"] > 0:
        control.write_watermarks(spark, control_path, [(pipeline, stats["max_date"])], now)
    return {"watermark": w, "since": since, "days": stats["rows"], "max_date": stats["max_date"]}


def daily_reprocess_range(spark: SparkSession, raw_sales: DataFrame, daily_path: str,
                          first: dt.date, last: dt.date, now: dt.datetime) -> dict:
    """Recompute the days from ``first`` through ``last`` that have raw rows;
    every other day and the watermark stay as they are."""
    recover_publishes(spark, daily_path, DAILY)
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    in_range = raw_sales.where((F.col("sold_at") >= F.lit(lo)) & (F.col("sold_at") < F.lit(hi)))
    batch, stats = materialize_observed(_stamped(daily_totals(in_range), now), {})
    _upsert_days(spark, batch, daily_path)
    return {"days": stats["rows"]}


def repair_late_days(spark: SparkSession, raw_sales: DataFrame, daily_path: str, control_path: str,
                     now: dt.datetime, pipeline: str = "daily_sales") -> int:
    """Recompute the days for which sales have landed since the load last ran.

    All other days stay as they are.  The control row keeps its date and is
    stamped ``now`` after the data.  Returns the number of days recomputed."""
    _recover(spark, daily_path, control_path)
    last = (read_or_empty(spark, control_path, CONTROL).where(F.col("pipeline") == F.lit(pipeline))
            .agg(F.max("updated_at").alias("run"), F.max("last_loaded_date").alias("date")).first())
    landed = raw_sales.where(F.col("ingested_at") >= F.lit(last.run or dt.datetime(1900, 1, 1)))
    # Days are bounded by the calendar.
    days = [r.day for r in landed.select(to_day("sold_at").alias("day")).where("day is not null").distinct().collect()]
    if days:
        first, end = min(days), max(days) + dt.timedelta(days=1)
        near = raw_sales.where((F.col("sold_at") >= F.lit(dt.datetime.combine(first, dt.time())))
                               & (F.col("sold_at") < F.lit(dt.datetime.combine(end, dt.time()))))
        batch = _stamped(daily_totals(near.where(to_day("sold_at").isin(days))), now)
        _upsert_days(spark, materialize(batch), daily_path)
    control.write_watermarks(spark, control_path, [(pipeline, last.date)], now)
    return len(days)


def daily_by_channel(spark: SparkSession, raw_sales: DataFrame, customers: DataFrame, path: str,
                     control_path: str, now: dt.datetime, pipeline: str = "daily_sales_by_channel") -> None:
    """Recompute the rollup by day and customer channel from one day before the watermark on.

    ``customers`` are staged ones.  Sales of unknown customers count under the
    NULL channel.  Sales are summed per customer and day before they meet the
    customers, so a hot buyer moves as one row a day and task."""
    recover_publishes(spark, path, schemas.CHANNEL_SALES)
    recover_publishes(spark, control_path, CONTROL)
    w = control.read_watermark(read_or_empty(spark, control_path, CONTROL), pipeline)
    since = w - dt.timedelta(days=1)
    sums = (raw_sales.where(F.col("sold_at") >= F.lit(dt.datetime.combine(since, dt.time())))
            .groupBy(to_day("sold_at").alias("sale_date"), "customer_id")
            .agg(F.sum(exact_product("quantity", "unit_price")).alias("total"), F.count(F.lit(1)).alias("sales")))
    channels = customers.groupBy("customer_id").agg(F.min("channel").alias("channel"))
    batch = (sums.join(channels, "customer_id", "left").groupBy("sale_date", "channel")
             .agg(F.sum("total").cast(schemas.DAY_TOTAL).alias("total_amount"), F.sum("sales").alias("sale_count")))
    kept = read_or_empty(spark, path, schemas.CHANNEL_SALES).where(F.col("sale_date") < F.lit(since))
    out = publish(kept.unionByName(_stamped(batch, now)), path, schemas.CHANNEL_SALES, metrics={"max_date": F.max("sale_date")})
    if out["rows"]:
        control.write_watermarks(spark, control_path, [(pipeline, max(w, out["max_date"]))], now)


def set_up_and_load(spark: SparkSession, seed: DataFrame, folder: str, now: dt.datetime,
                    pipeline: str = "daily_sales") -> None:
    """Create what is missing of a sales store, its rollup and its control table, then load the rollup.

    A new store starts with the rows of ``seed``.  The first load takes the whole
    store, later ones recompute from one day before the watermark on.  Sales
    without a time are set aside in a table of their own."""
    store, daily_path, control_path = f"{folder}/sales", f"{folder}/daily_sales", f"{folder}/load_control"
    ensure_table(spark, store, schemas.RAW_SALES, seed=seed)
    ensure_table(spark, daily_path, DAILY)
    ensure_table(spark, control_path, CONTROL)
    sales = read_or_empty(spark, store, schemas.RAW_SALES)
    if control.watermark_status(read_or_empty(spark, control_path, CONTROL), pipeline).isEmpty():
        daily_full_refresh_quarantine(spark, sales, daily_path, control_path, f"{folder}/undated_sales", now, pipeline)
    else:
        replace_rows(sales.where(F.col("sold_at").isNull()), f"{folder}/undated_sales")
        daily_incremental(spark, sales, daily_path, control_path, now, pipeline)


def load_daily(spark: SparkSession, raw_sales: DataFrame, daily_path: str, control_path: str,
               mode: str, now: dt.datetime, pipeline: str = "daily_sales") -> tuple[str, int]:
    """Run the full or incremental rollup chosen by a case-insensitive mode
    and return (mode, rows in the rollup afterwards).  Unknown modes fail
    before anything is read or written."""
    chosen = mode.lower() if isinstance(mode, str) else ""
    if chosen not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")
    if chosen == "full":
        daily_full_refresh(spark, raw_sales, daily_path, control_path, now, pipeline)
    else:
        daily_incremental(spark, raw_sales, daily_path, control_path, now, pipeline)
    return chosen, read_or_empty(spark, daily_path, DAILY).count()

