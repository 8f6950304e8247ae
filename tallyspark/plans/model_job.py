"""The layered model job: stage both raw tables, then build monthly revenue
v1 and v2 and the top-customers mart on top of the published staging tables.

Each layer is written as a Parquet table that replaces its earlier copy, and
the next layer reads the published table rather than recomputing the one
below it -- the same layering as the SQL views of ``plans.views``, materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import models
from tallyspark.sources.tables import replace_rows

def build_sales_models(spark: SparkSession, raw_sales: DataFrame, raw_customers: DataFrame,
                       out_dir: str) -> DataFrame:
    """Publish the five models under ``out_dir`` and return (model, row_count)."""
    counts = []

    def publish_model(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        counts.append((name, replace_rows(df, path)["rows"]))
        return spark.read.schema(df.schema).parquet(path)

    stg_sales = publish_model("stg_sales", models.stage_sales(raw_sales))
    stg_customers = publish_model("stg_customers", models.stage_customers(raw_customers))
    publish_model("monthly_revenue_v1", models.monthly_revenue(stg_sales))
    publish_model("monthly_revenue_v2", models.monthly_revenue_metrics(stg_sales))
    publish_model("top_customers", models.top_customers(stg_sales, stg_customers))
    return spark.createDataFrame(counts, "model string, row_count bigint")
