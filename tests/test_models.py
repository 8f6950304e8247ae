import pytest

from tallyspark.jobs import models as jobs
from tallyspark.plans import models
from tests.oracle import assert_same

CASES = [
    (jobs.stage_sales, models.STAGE_SALES_SQL,
     ["sale_id", "customer_id", "sale_date", "product", "quantity", "unit_price", "amount"]),
    (jobs.stage_customers, models.STAGE_CUSTOMERS_SQL,
     ["customer_id", "name", "signup_date", "channel"]),
    (jobs.monthly_revenue, models.MONTHLY_REVENUE_SQL, ["customer_id", "month", "revenue"]),
    (jobs.monthly_revenue_metrics, models.MONTHLY_REVENUE_METRICS_SQL,
     ["customer_id", "month", "revenue", "sale_count", "avg_ticket", "cumulative_revenue"]),
    (jobs.top_customers_90d, models.TOP_CUSTOMERS_90D_SQL,
     ["customer_id", "name", "window_revenue", "rank"]),
    (jobs.top_customers_as_of, models.TOP_CUSTOMERS_AS_OF_SQL,
     ["customer_id", "name", "window_revenue", "rank"]),
    (jobs.daily_totals, models.DAILY_TOTALS_SQL, ["sale_date", "total_amount", "sale_count"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_models_match_sql(spark, medium_dir, job, sql, cols):
    assert_same(job(spark, medium_dir), medium_dir, sql, cols)


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_models_match_sql_on_odd_rows(spark, data_root, job, sql, cols):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql, cols)


def test_build_sales_models(spark, medium_dir):
    assert_same(jobs.build_sales_models(spark, medium_dir), medium_dir, jobs.BUILD_SALES_MODELS_SQL,
                ["model", "row_count"])


def test_model_layers_agree(spark, medium_dir):
    """v1 equals the first three columns of v2, and each customer's last
    running total equals that customer's revenue."""
    from pyspark.sql import functions as F

    v1 = jobs.monthly_revenue(spark, medium_dir)
    v2 = jobs.monthly_revenue_metrics(spark, medium_dir)
    assert v1.exceptAll(v2.select(*v1.columns)).count() == 0
    assert v2.select(*v1.columns).exceptAll(v1).count() == 0
    totals = v2.groupBy("customer_id").agg(F.sum("revenue").alias("total"),
                                           F.max_by("cumulative_revenue", F.col("month")).alias("last"))
    nulls_last = v2.where(F.col("month").isNotNull()).select("customer_id").distinct()
    bad = totals.join(nulls_last, "customer_id").where(F.col("total") != F.col("last"))
    assert bad.count() == 0
