"""Streaming loads on small made-up landing files, fed in two slices with a
restart from the checkpoint in between."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans import models
from tallyspark.streaming import jobs as streams
from tallyspark.workspace import new_run_dir

D = decimal.Decimal
d, t = dt.date, dt.datetime


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def raw(sale_id, customer, sold, qty, price, ingested):
    return (sale_id, customer, sold, "item", qty, None if price is None else D(price), ingested)


def test_daily_totals_stream_keeps_rows_within_lateness(spark):
    run = new_run_dir(spark, "test_stream_daily")
    landing, target, cp = f"{run}/in", f"{run}/out", f"{run}/cp"
    # Made-up sales: the first slice reaches Jan 10; the second brings a row
    # for Jan 9 (one day late, kept), one for Jan 7 (too late, dropped) and
    # one without a sale time (dropped).
    first = [raw(1, 1, t(2024, 1, 9, 10), 1, "5.00", t(2024, 1, 9, 11)),
             raw(2, 1, t(2024, 1, 10, 10), 2, "5.00", t(2024, 1, 10, 11))]
    land(spark, first, schemas.RAW_SALES, landing)
    streams.daily_totals_stream(spark, landing, target, cp)
    second = [raw(3, 2, t(2024, 1, 9, 23), 1, "1.00", t(2024, 1, 11, 8)),
              raw(4, 2, t(2024, 1, 7, 8), 1, "1.00", t(2024, 1, 11, 9)),
              raw(5, 2, None, 1, "1.00", t(2024, 1, 11, 9)),
              raw(6, 3, t(2024, 1, 11, 9), None, "3.00", t(2024, 1, 11, 10))]
    land(spark, second, schemas.RAW_SALES, landing)
    streams.daily_totals_stream(spark, landing, target, cp)
    streams.daily_totals_stream(spark, landing, target, cp)
    got = {r.sale_date: (r.total_amount, r.sale_count)
           for r in streams.read_daily_totals(spark, target).collect()}
    assert got == {d(2024, 1, 9): (D("6.00"), 2), d(2024, 1, 10): (D("10.00"), 1),
                   d(2024, 1, 11): (D("0.00"), 1)}


def test_monthly_revenue_stream_equals_batch_model(spark):
    run = new_run_dir(spark, "test_stream_monthly")
    landing, target, cp = f"{run}/in", f"{run}/out", f"{run}/cp"
    # Made-up sales with a NULL customer, a NULL sale time and a very late row.
    rows = [raw(1, 1, t(2024, 1, 5), 1, "5.00", t(2024, 1, 5, 1)),
            raw(2, None, t(2024, 1, 6), 2, "2.50", t(2024, 1, 6, 1)),
            raw(3, 1, None, 1, "1.00", t(2024, 1, 7, 1)),
            raw(4, 1, t(2024, 2, 1), 0, "9.00", t(2024, 2, 1, 1)),
            raw(5, 1, t(2024, 1, 2), 3, "1.00", t(2024, 3, 1, 1))]
    land(spark, rows[:3], schemas.RAW_SALES, landing)
    streams.monthly_revenue_stream(spark, landing, target, cp)
    land(spark, rows[3:], schemas.RAW_SALES, landing)
    streams.monthly_revenue_stream(spark, landing, target, cp)
    got = {tuple(r) for r in streams.read_monthly_revenue(spark, target).collect()}
    batch = models.monthly_revenue(models.stage_sales(spark.createDataFrame(rows, schemas.RAW_SALES)))
    want = {tuple(r) for r in batch.collect()}
    assert got == want and len(want) == 4


def landed(sale_id, amount, landed_at, day=d(2024, 1, 1), customer=1):
    return (sale_id, customer, 100, day, None if amount is None else D(amount), landed_at)


def test_upsert_stream_latest_valid_delivery_wins(spark):
    run = new_run_dir(spark, "test_stream_upsert")
    landing, target, cp = f"{run}/in", f"{run}/out", f"{run}/cp"
    # Made-up deliveries: id 1 is corrected, id 2's correction lacks an
    # amount, id 3 only ever arrives incomplete, id 4 moves to another month.
    first = [landed(1, "1.00", t(2024, 1, 1, 9)), landed(2, "2.00", t(2024, 1, 1, 9)),
             landed(3, None, t(2024, 1, 1, 9)), landed(4, "4.00", t(2024, 1, 1, 9))]
    second = [landed(1, "1.50", t(2024, 1, 3, 9)), landed(2, None, t(2024, 1, 3, 9)),
              landed(1, "1.50", t(2024, 1, 3, 9)),
              landed(4, "4.00", t(2024, 1, 3, 9), day=d(2024, 2, 2))]
    land(spark, first, schemas.LANDED_SALES, landing)
    streams.upsert_by_id_stream(spark, landing, target, cp)
    land(spark, second, schemas.LANDED_SALES, landing)
    streams.upsert_by_id_stream(spark, landing, target, cp)
    got = sorted(tuple(r) for r in streams.read_latest_sales(spark, target).collect())
    assert got == [(1, 1, 100, d(2024, 1, 1), D("1.50")), (2, 1, 100, d(2024, 1, 1), D("2.00")),
                   (4, 1, 100, d(2024, 2, 2), D("4.00"))]


def test_quarantine_stream_splits_every_row_once(spark):
    run = new_run_dir(spark, "test_stream_quarantine")
    landing, cp = f"{run}/in", f"{run}/cp"
    clean, quarantine = f"{run}/clean", f"{run}/quarantine"
    rows = [landed(1, "1.00", t(2024, 1, 1)), landed(2, None, t(2024, 1, 1)),
            landed(2, None, t(2024, 1, 1)), landed(3, "3.00", t(2024, 1, 2), customer=None)]
    land(spark, rows[:2], schemas.LANDED_SALES, landing)
    streams.quarantine_stream(spark, landing, clean, quarantine, cp)
    land(spark, rows[2:], schemas.LANDED_SALES, landing)
    streams.quarantine_stream(spark, landing, clean, quarantine, cp)
    streams.quarantine_stream(spark, landing, clean, quarantine, cp)
    q = streams.read_split(spark, quarantine)
    assert sorted(r.sale_id for r in q.collect()) == [2, 2, 3]
    assert streams.read_split(spark, clean).count() == 1
    assert q.where(F.col("amount").isNull()).count() == 2
