"""Approximate reports checked against exact answers within their error bounds."""

import math

from pyspark.sql import functions as F

from tallyspark.jobs import models as model_jobs
from tallyspark.jobs import reports as jobs


def test_daily_active_customers_within_bounds(spark, medium_dir):
    staged = model_jobs.stage_sales(spark, medium_dir).where(F.col("sale_date").isNotNull())
    exact = {r.sale_date: r.n for r in staged.groupBy("sale_date")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.sale_date: r.active_customers
           for r in jobs.approx_daily_active_customers(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d] - n) / n if n else abs(got[d]) for d, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_ticket_quantiles_within_rank_error(spark, medium_dir):
    staged = model_jobs.stage_sales(spark, medium_dir).where(F.col("sale_date").isNotNull())
    pdf = staged.select(F.trunc("sale_date", "month").alias("month"), "amount").toPandas()
    got = {r.month: r for r in jobs.approx_ticket_quantiles(spark, medium_dir).collect()}
    for month, g in pdf.groupby("month"):
        values = sorted(g["amount"])
        n = len(values)
        row = got[month]
        assert row.n_rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            exact_pos = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= exact_pos <= hi + 0.01 * n, (month, q, v)


def test_top_products_report_every_heavy_hitter(spark, medium_dir):
    staged = model_jobs.stage_sales(spark, medium_dir)
    named = staged.where(F.col("product").isNotNull() & (F.col("product") != ""))
    total = named.count()
    exact = {r.product: r["count"] for r in named.groupBy("product").count().collect()}
    got = {r.product: r.est_rows for r in jobs.approx_top_products(spark, medium_dir).collect()}
    for p, c in exact.items():
        if c >= 0.02 * total:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.01 * total
        assert abs(est - exact[p]) <= 0.005 * total
