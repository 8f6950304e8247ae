"""Jobs over the layered models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs import inputs
from tallyspark.plans import model_job, models
from tallyspark.workspace import new_run_dir

# Report date of the fixed-date mart: the 90 days up to the end of 2024.
AS_OF_MART = dt.date(2024, 12, 31)


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale line cleaned and typed."""
    return models.stage_sales(inputs.raw_sales(spark, data_dir))


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with title-cased name, sign-up date and clean channel."""
    return models.stage_customers(inputs.raw_customers(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer and month (model version 1)."""
    return models.monthly_revenue(stage_sales(spark, data_dir))


def monthly_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with count, average ticket and running total (version 2)."""
    return models.monthly_revenue_metrics(stage_sales(spark, data_dir))


def top_customers_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 known customers over the 90 days ending at the latest sale."""
    return models.top_customers(stage_sales(spark, data_dir), stage_customers(spark, data_dir))


def top_customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 known customers over the 90 days ending at a fixed report date."""
    return models.top_customers(stage_sales(spark, data_dir), stage_customers(spark, data_dir),
                                as_of=AS_OF_MART)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and row count per sale day, all days."""
    return models.daily_totals(inputs.raw_sales(spark, data_dir))


def build_sales_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging, monthly revenue v1 and v2 and the mart; report row counts."""
    return model_job.build_sales_models(
        spark, inputs.raw_sales(spark, data_dir), inputs.raw_customers(spark, data_dir),
        new_run_dir(spark, "build_sales_models"))


BUILD_SALES_MODELS_SQL = f"""
SELECT 'stg_sales' AS model, count(*) AS row_count FROM ({models.STAGE_SALES_SQL})
UNION ALL SELECT 'stg_customers', count(*) FROM ({models.STAGE_CUSTOMERS_SQL})
UNION ALL SELECT 'monthly_revenue_v1', count(*) FROM ({models.MONTHLY_REVENUE_SQL})
UNION ALL SELECT 'monthly_revenue_v2', count(*) FROM ({models.MONTHLY_REVENUE_METRICS_SQL})
UNION ALL SELECT 'top_customers', count(*) FROM ({models.TOP_CUSTOMERS_90D_SQL})
"""
