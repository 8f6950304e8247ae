"""Report jobs over the raw, staged and rollup tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.jobs import inputs
from tallyspark.jobs.models import stage_customers, stage_sales
from tallyspark.plans import checks, control, models, reports

# Report dates and the load whose control row the status reports show.
AS_OF_REPORT = dt.date(2024, 12, 31)
AS_OF_ROLLUP = dt.date(2024, 12, 20)
ROLLUP_PIPELINE = "daily_sales"
WATERMARK_NAMES = ("daily_sales", "DAILY_SALES", "monthly_revenue", "daily_sales_backfill",
                   "no_such_load")
TEXT_LIMITS = (("raw_customers", "name", schemas.NAME_LIMIT),
               ("raw_customers", "channel", schemas.CHANNEL_LIMIT),
               ("raw_sales", "product", schemas.PRODUCT_LIMIT))


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales with their declared schema; a missing or retyped column fails."""
    return inputs.raw_sales(spark, data_dir)


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enriched_sales(stage_sales(spark, data_dir), stage_customers(spark, data_dir))


def customer_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_name_tokens(inputs.raw_customers(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_profile(inputs.raw_sales(spark, data_dir))


def reconcile_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_daily(models.daily_totals(inputs.raw_sales(spark, data_dir)),
                                   inputs.daily_sales(spark, data_dir))


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_sale_ids(inputs.raw_sales(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_sales(stage_sales(spark, data_dir), inputs.raw_customers(spark, data_dir),
                                inputs.customer_arrivals(spark, data_dir))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_customers(stage_sales(spark, data_dir),
                                      stage_customers(spark, data_dir), AS_OF_REPORT)


def future_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.future_dated_sales(inputs.raw_sales(spark, data_dir))


def corrected_amounts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.corrected_amounts(inputs.landed_sales(spark, data_dir))


def product_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_name_normalization(inputs.raw_sales(spark, data_dir))


def customer_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_product_list(stage_sales(spark, data_dir))


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_revenue_rank(stage_sales(spark, data_dir))


def daily_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_running_revenue(stage_sales(spark, data_dir))


def top_days_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_days_by_revenue(inputs.raw_sales(spark, data_dir))


def channel_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_monthly_revenue(stage_sales(spark, data_dir),
                                           stage_customers(spark, data_dir))


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.signup_cohort_revenue(stage_sales(spark, data_dir),
                                         stage_customers(spark, data_dir))


def top_products_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(stage_sales(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_lifetime_summary(stage_sales(spark, data_dir))


def monthly_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_top_customers(stage_sales(spark, data_dir))


def product_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_monthly_revenue(stage_sales(spark, data_dir))


def sales_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_global_stats(stage_sales(spark, data_dir))


def recent_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_sales_count(stage_sales(spark, data_dir), AS_OF_REPORT)


def over_length_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.over_length_values(inputs.raw_customers(spark, data_dir),
                                      inputs.raw_sales(spark, data_dir), TEXT_LIMITS)


def validate_landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.validate_landed_sales(inputs.landed_sales(spark, data_dir))


def validate_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.validate_raw_sales(inputs.raw_sales(spark, data_dir))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_daily_active_customers(stage_sales(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_ticket_quantiles(stage_sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_products(stage_sales(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_days(inputs.daily_sales(spark, data_dir))


def day_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_loaded(inputs.daily_sales(spark, data_dir), AS_OF_ROLLUP)


def watermark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.watermark_status(inputs.load_control(spark, data_dir), ROLLUP_PIPELINE)


def read_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.watermarks(inputs.load_control(spark, data_dir), WATERMARK_NAMES)
