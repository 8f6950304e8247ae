"""The day-by-day replay checked against a literal simulation of its runs."""

import datetime as dt
import decimal

import pandas as pd
import pytest

from tallyspark import schemas
from tallyspark.jobs import loads as jobs
from tallyspark.plans import replay
from tallyspark.workspace import new_run_dir

EPOCH = dt.date(1900, 1, 1)
VALUES = ["customer_id", "product_id", "sale_date", "amount"]


def simulate(landed: pd.DataFrame):
    """Run the overlap rule once per landing day over the whole feed as it
    stood at the end of that day, exactly as the load is specified."""
    landed = landed.copy()
    landed["day"] = pd.to_datetime(landed["landed_at"]).dt.date
    target, report = {}, []
    for day in sorted(landed["day"].unique()):
        seen = landed[landed["day"] <= day]
        latest = seen[seen["landed_at"] == seen.groupby("sale_id")["landed_at"].transform("max")]
        latest = latest.drop_duplicates(["sale_id", *VALUES])
        assert not latest["sale_id"].duplicated().any(), "conflicting deliveries"
        valid = latest.dropna(subset=VALUES)
        w = max((r["sale_date"] for r in target.values()), default=EPOCH)
        n = 0
        for row in valid.itertuples(index=False):
            if row.sale_date >= w and row.sale_id not in target:
                target[row.sale_id] = {c: getattr(row, c) for c in VALUES}
                n += 1
        report.append((day, w, n))
    rows = {(k, v["customer_id"], v["product_id"], v["sale_date"], v["amount"])
            for k, v in target.items()}
    return rows, report


def _rows(df):
    return {tuple(r) for r in df.select("sale_id", *VALUES).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_backfill_matches_literal_runs(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    landed = pd.read_parquet(f"{data_dir}/landed_sales.parquet")
    want_rows, want_report = simulate(landed)
    assert _rows(jobs.backfill_by_day(spark, data_dir)) == want_rows
    got = sorted(tuple(r) for r in jobs.load_report(spark, data_dir).collect())
    assert got == sorted(want_report)


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_SALES)


def test_backfill_when_a_sale_date_moves_later(spark):
    d, t = dt.date, dt.datetime
    # Made-up feed: id 2 is first delivered for Jan 2, then re-dated to Jan 9
    # after it was loaded; id 4 lands with a missing amount and is corrected
    # later; id 5 arrives after the watermark passed its date; id 6 is an
    # exact copy delivered twice.
    rows = [
        (1, 10, 100, d(2024, 1, 1), 5, t(2024, 1, 1, 20)),
        (2, 10, 100, d(2024, 1, 2), 6, t(2024, 1, 2, 20)),
        (3, 11, 101, d(2024, 1, 3), 7, t(2024, 1, 3, 20)),
        (2, 10, 100, d(2024, 1, 9), 6, t(2024, 1, 4, 8)),
        (4, 12, 102, d(2024, 1, 4), None, t(2024, 1, 4, 9)),
        (4, 12, 102, d(2024, 1, 4), 8, t(2024, 1, 5, 9)),
        (5, 13, 103, d(2024, 1, 1), 9, t(2024, 1, 6, 9)),
        (6, 14, 104, d(2024, 1, 6), 1, t(2024, 1, 6, 10)),
        (6, 14, 104, d(2024, 1, 6), 1, t(2024, 1, 6, 10)),
    ]
    rows = [r[:4] + (None if r[4] is None else decimal.Decimal(r[4]),) + r[5:] for r in rows]
    feed = _feed(spark, rows)
    run_dir = new_run_dir(spark, "test_replay")
    report = replay.backfill_by_day(spark, feed, f"{run_dir}/t", f"{run_dir}/r")
    want_rows, want_report = simulate(feed.toPandas())
    got = spark.read.parquet(f"{run_dir}/t")
    assert _rows(got) == want_rows
    assert sorted(tuple(r) for r in report.collect()) == sorted(want_report)
    again = replay.backfill_by_day(spark, feed, f"{run_dir}/t", f"{run_dir}/r")
    assert sorted(tuple(r) for r in again.collect()) == sorted(want_report)
    assert _rows(spark.read.parquet(f"{run_dir}/t")) == want_rows
