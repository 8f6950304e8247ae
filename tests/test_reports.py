import pytest

from tallyspark.jobs import reports as jobs
from tallyspark.plans import checks, control
from tallyspark.plans import reports as plans
from tests.oracle import assert_same

CASES = [
    (jobs.enriched_sales, plans.ENRICHED_SALES_SQL),
    (jobs.customer_name_tokens, plans.CUSTOMER_NAME_TOKENS_SQL),
    (jobs.late_arrival_profile, plans.LATE_ARRIVAL_PROFILE_SQL),
    (jobs.reconcile_daily_sales, plans.RECONCILE_DAILY_SALES_SQL),
    (jobs.duplicate_sale_ids, plans.DUPLICATE_SALE_IDS_SQL),
    (jobs.orphan_sales, plans.ORPHAN_SALES_SQL),
    (jobs.inactive_customers, plans.INACTIVE_CUSTOMERS_SQL),
    (jobs.future_dated_sales, plans.FUTURE_DATED_SALES_SQL),
    (jobs.corrected_amounts_report, plans.CORRECTED_AMOUNTS_REPORT_SQL),
    (jobs.product_name_normalization, plans.PRODUCT_NAME_NORMALIZATION_SQL),
    (jobs.customer_product_list, plans.CUSTOMER_PRODUCT_LIST_SQL),
    (jobs.customer_revenue_rank, plans.CUSTOMER_REVENUE_RANK_SQL),
    (jobs.daily_running_revenue, plans.DAILY_RUNNING_REVENUE_SQL),
    (jobs.top_days_by_revenue, plans.TOP_DAYS_BY_REVENUE_SQL),
    (jobs.channel_monthly_revenue, plans.CHANNEL_MONTHLY_REVENUE_SQL),
    (jobs.signup_cohort_revenue, plans.SIGNUP_COHORT_REVENUE_SQL),
    (jobs.top_products_90d, plans.TOP_PRODUCTS_90D_SQL),
    (jobs.customer_lifetime_summary, plans.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (jobs.monthly_top_customers, plans.MONTHLY_TOP_CUSTOMERS_SQL),
    (jobs.product_monthly_revenue, plans.PRODUCT_MONTHLY_REVENUE_SQL),
    (jobs.sales_global_stats, plans.SALES_GLOBAL_STATS_SQL),
    (jobs.recent_sales_count, plans.RECENT_SALES_COUNT_SQL),
    (jobs.over_length_values, plans.OVER_LENGTH_VALUES_SQL),
    (jobs.latest_days, plans.LATEST_DAYS_SQL),
    (jobs.day_loaded, plans.DAY_LOADED_SQL),
    (jobs.validate_landed_sales, checks.VALIDATE_LANDED_SALES_SQL),
    (jobs.validate_raw_sales, checks.VALIDATE_RAW_SALES_SQL),
    (jobs.watermark_status, control.WATERMARK_STATUS_SQL),
    (jobs.read_watermark, control.READ_WATERMARK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_reports_match_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_reports_match_sql_on_odd_rows(spark, data_root, job, sql):
    assert_same(job(spark, f"{data_root}/odd"), f"{data_root}/odd", sql)
