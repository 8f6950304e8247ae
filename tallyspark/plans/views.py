"""The five layered sales models as named views for SQL users.

Each view is stored as SQL text over the raw files and the views below it, so
every query sees the raw tables as they are then, and Spark still plans all
layers as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEWS = {
    "stg_sales": """
        SELECT sale_id, customer_id, cast(sold_at AS date) AS sale_date, lower(trim(product)) AS product,
               nullif(quantity, 0) AS quantity, unit_price,
               cast(coalesce(quantity, 0) * coalesce(unit_price, 0) AS decimal(14,2)) AS amount
        FROM parquet.`{raw_sales}`""",
    "stg_customers": """
        SELECT customer_id, initcap(trim(coalesce(name, ''))) AS name, cast(signup_ts AS date) AS signup_date,
               lower(trim(channel)) AS channel
        FROM parquet.`{raw_customers}`""",
    "monthly_revenue_v1": """
        SELECT customer_id, trunc(sale_date, 'month') AS month, cast(sum(amount) AS decimal(38,2)) AS revenue
        FROM stg_sales GROUP BY ALL""",
    # The average is rounded once, half away from zero, in whole cents.
    "monthly_revenue_v2": """
        WITH months AS (
            SELECT customer_id, trunc(sale_date, 'month') AS month, cast(sum(amount) AS decimal(38,2)) AS revenue,
                   count(*) AS sale_count
            FROM stg_sales GROUP BY customer_id, trunc(sale_date, 'month'))
        SELECT customer_id, month, revenue, sale_count,
               cast(if(revenue < 0, -1, 1) * 0.01BD
                    * ((2 * cast(abs(revenue) * 100 AS decimal(35,0)) + sale_count) div (2 * sale_count)) AS decimal(14,2)) AS avg_ticket,
               cast(sum(revenue) OVER (PARTITION BY customer_id ORDER BY month NULLS FIRST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS decimal(38,2)) AS cumulative_revenue
        FROM months""",
    "top_customers": """
        WITH recent AS (
            SELECT customer_id, cast(sum(amount) AS decimal(38,2)) AS window_revenue
            FROM stg_sales WHERE sale_date >= (SELECT date_sub(max(sale_date), 90) FROM stg_sales) GROUP BY customer_id),
        best AS (
            SELECT customer_id, name, window_revenue FROM recent JOIN stg_customers USING (customer_id)
            ORDER BY window_revenue DESC, customer_id LIMIT 10)
        SELECT *, dense_rank() OVER (ORDER BY window_revenue DESC) AS rank FROM best""",
}

TOP_CUSTOMER_HISTORY = """
    SELECT customer_id, month, name, rank, revenue, sale_count, avg_ticket, cumulative_revenue
    FROM monthly_revenue_v2 JOIN top_customers USING (customer_id)"""


def define_views(spark: SparkSession, raw_sales_path: str, raw_customers_path: str) -> None:
    """Define or replace the session's views over the two raw tables."""
    paths = {"raw_sales": raw_sales_path.replace("`", "``"), "raw_customers": raw_customers_path.replace("`", "``")}
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(**paths)}")


def top_customer_history(spark: SparkSession, raw_sales_path: str, raw_customers_path: str) -> DataFrame:
    """Every month of the current top customers, asked in SQL over the views."""
    define_views(spark, raw_sales_path, raw_customers_path)
    return spark.sql(TOP_CUSTOMER_HISTORY)
