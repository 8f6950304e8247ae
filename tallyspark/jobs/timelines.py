"""Reports that follow customers over time: their records, the record valid at
each sale, their running revenue, and the distinct buyers of a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import to_day
from tallyspark.functions.money import line_amount
from tallyspark.jobs import inputs
from tallyspark.jobs.loads import CUTOFF
from tallyspark.operators.relational import running_total_by_block
from tallyspark.plans import buyers, customers
from tallyspark.sources.tables import read_or_empty
from tallyspark.workspace import new_run_dir


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every customer, with the period in which it was valid."""
    return customers.customer_history(inputs.raw_customers(spark, data_dir), inputs.read_input(spark, data_dir, "customer_changes"),
                                      inputs.customer_arrivals(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.raw_sales(spark, data_dir).select("sale_id", "customer_id", "sold_at", line_amount("quantity", "unit_price").alias("amount"))


def sales_with_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the customer record that was valid when it was made."""
    return customers.with_valid_record(_sales(spark, data_dir), customer_history(spark, data_dir))


def running_revenue_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its customer's revenue up to and including it."""
    return running_total_by_block(_sales(spark, data_dir), "customer_id", to_day("sold_at"), ["sold_at", "sale_id"], "amount", "running_revenue")


def buyers_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers of the last 91 dates and of all dates up to each sale day, from stored
    daily summaries that take up the sales in two runs."""
    path = f"{new_run_dir(spark, 'buyers_in_period')}/day_buyers"
    sales = inputs.raw_sales(spark, data_dir)
    early = F.col("ingested_at") < F.lit(CUTOFF)
    buyers.add_day_summaries(spark, sales.where(early), path)
    buyers.add_day_summaries(spark, sales.where(~early), path)
    return buyers.buyers_by_day(read_or_empty(spark, path, buyers.SUMMARIES))


# Expected-result SQL (DuckDB) for the jobs above whose results are exact.
CUSTOMER_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT customer_id, landed_at AS valid_from, name, signup_ts, channel FROM customer_changes
  UNION ALL
  SELECT customer_id, landed_at, name, signup_ts, channel FROM customer_arrivals ANTI JOIN customer_changes USING (customer_id, landed_at)
  UNION ALL SELECT customer_id, NULL, name, signup_ts, channel FROM raw_customers),
r AS (
  SELECT * FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1
       OR (name, signup_ts, channel) IS DISTINCT FROM (lag(name) OVER w, lag(signup_ts) OVER w, lag(channel) OVER w))
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       name, signup_ts, channel
FROM r
"""

_SALES_SQL = """
SELECT sale_id, customer_id, sold_at, CAST(coalesce(quantity, 0) * coalesce(unit_price, 0) AS DECIMAL(14,2)) AS amount FROM raw_sales
"""

SALES_WITH_CUSTOMER_RECORD_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}), s AS ({_SALES_SQL})
SELECT sale_id, s.customer_id, sold_at, amount, name, channel, valid_from AS record_from, h.customer_id IS NOT NULL AS customer_known
FROM s LEFT JOIN h ON s.customer_id = h.customer_id AND sold_at IS NOT NULL
  AND (valid_from IS NULL OR valid_from <= sold_at) AND (valid_to IS NULL OR sold_at < valid_to)
"""

RUNNING_REVENUE_PER_SALE_SQL = f"""
SELECT *, CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY sold_at NULLS FIRST, sale_id) AS DECIMAL(38,2)) AS running_revenue
FROM ({_SALES_SQL})
"""
