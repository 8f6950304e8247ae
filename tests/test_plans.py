"""Physical-plan checks: filters reach the scan, no Python runs per row, and
the mart limits before it ranks."""

import pytest

from tallyspark.jobs import models as model_jobs
from tallyspark.jobs import reports as report_jobs
from tallyspark.plans import models


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    model_jobs.stage_sales, model_jobs.monthly_revenue_metrics, model_jobs.top_customers_90d,
    report_jobs.customer_lifetime_summary, report_jobs.monthly_top_customers,
    report_jobs.approx_ticket_quantiles, report_jobs.customer_product_list,
])
def test_no_python_in_plans(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_mart_limits_before_ranking(spark, small_dir):
    p = model_jobs.top_customers_90d(spark, small_dir)._jdf.queryExecution().executedPlan()
    text = p.toString()
    assert text.index("Window") < text.index("TakeOrderedAndProject")


def test_window_and_since_bounds_reach_the_scan(spark, small_dir):
    import datetime as dt

    from tallyspark.jobs import inputs

    raw = inputs.raw_sales(spark, small_dir)
    assert "GreaterThanOrEqual(sold_at" in plan(models.daily_totals(raw, since=dt.date(2024, 12, 19)))
    assert "GreaterThanOrEqual(sold_at" in plan(model_jobs.top_customers_as_of(spark, small_dir))
    assert "GreaterThanOrEqual(sold_at" in plan(model_jobs.top_customers_90d(spark, small_dir))


def test_monthly_top_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(report_jobs.monthly_top_customers(spark, small_dir))


@pytest.mark.parametrize("job", [
    report_jobs.channel_monthly_revenue, report_jobs.signup_cohort_revenue, report_jobs.orphan_sales])
def test_sales_are_summed_before_they_meet_customers(spark, small_dir, job):
    text = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "sum(" in text[text.rindex("Join "):]


def test_target_watermark_reads_only_the_newest_month(spark):
    import datetime as dt
    import decimal

    from tallyspark import schemas
    from tallyspark.plans import landed as L
    from tallyspark.workspace import new_run_dir

    path = f"{new_run_dir(spark, 'test_watermark_pruning')}/t"
    rows = [(i, 1, 1, dt.date(2024, m, 1 + i % 27), decimal.Decimal("1.00"))
            for i, m in enumerate([1, 2, 3, 3, 5, 5])]
    L.append_overlap(spark, spark.createDataFrame(rows, schemas.LOADED_SALES), path)
    assert L.stored_watermark(spark, path) == max(r[3] for r in rows)
    full = spark.read.schema(L.TARGET_SCHEMA).parquet(path)
    newest = full.where(full[L.PARTITION] == dt.date(2024, 5, 1))
    text = plan(newest.agg({"sale_date": "max"}))
    partition_filters = text[text.index("PartitionFilters: ["):]
    partition_filters = partition_filters[:partition_filters.index("]")]
    assert "sale_month" in partition_filters and "2024-05-01" in partition_filters


def test_small_batch_never_shuffles_the_target(spark, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from tallyspark.jobs import inputs
    from tallyspark.operators.merge import unseen
    from tallyspark.plans import landed as L
    from tallyspark.workspace import new_run_dir

    path = f"{new_run_dir(spark, 'test_unseen_plan')}/t"
    L.copy_full_refresh(spark, inputs.landed_sales(spark, small_dir), path, dt.datetime(2024, 7, 1))
    batch = L.clean_source(inputs.landed_sales(spark, small_dir)).rows.where(
        F.col("sale_date") >= F.lit(dt.date(2024, 12, 1)))
    new = unseen(batch, L.read_target(spark, path), [L.KEY])
    new.collect()
    text = new._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in text and "LeftAnti" in text
    assert "SortMergeJoin" not in text
