"""The layered sales models: staging, monthly revenue (two versions), the
top-customers mart and the daily totals.

Models are pure ``DataFrame -> DataFrame`` functions with no I/O, so they
compose into one lazy plan: Catalyst prunes the columns each model needs and
pushes date filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start, to_day
from tallyspark.functions.money import exact_product, line_amount, ratio_to_cents, sum_money
from tallyspark.functions.text import clean_code, title_case
from tallyspark.operators.relational import dense_rank_of_top, running_total, trailing_window


def stage_sales(raw_sales: DataFrame) -> DataFrame:
    """Every raw sale line, cleaned and typed; nothing is dropped.

    sale_date is the calendar date of sold_at; product loses outer spaces and
    is lower-cased; a zero quantity becomes NULL; amount is the exact line
    amount with NULL quantity or price counted as 0.
    """
    return raw_sales.select(
        "sale_id",
        "customer_id",
        to_day("sold_at").alias("sale_date"),
        clean_code("product").alias("product"),
        F.nullif(F.col("quantity"), F.lit(0)).alias("quantity"),
        "unit_price",
        line_amount("quantity", "unit_price").alias("amount"),
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Every customer with a title-cased name, sign-up date and clean channel."""
    return raw_customers.select(
        "customer_id",
        title_case("name").alias("name"),
        to_day("signup_ts").alias("signup_date"),
        clean_code("channel").alias("channel"),
    )


def _monthly_groups(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("customer_id", month_start("sale_date").alias("month"))
            .agg(sum_money("amount").alias("revenue"),
                 F.count(F.lit(1)).alias("sale_count")))


def monthly_revenue(staged: DataFrame) -> DataFrame:
    """Revenue per customer and calendar month (version 1).  NULL customers and
    NULL months form their own groups."""
    return _monthly_groups(staged).select("customer_id", "month", "revenue")


def monthly_revenue_metrics(staged: DataFrame) -> DataFrame:
    """Version 2: adds the sale count, the average ticket (rounded once, half
    away from zero) and the customer's running revenue.

    The window runs after the aggregation, so it sees one row per
    customer-month: even the busiest customer has only as many rows as months.
    """
    g = _monthly_groups(staged).withColumn(
        "avg_ticket", ratio_to_cents("revenue", "sale_count"))
    g = running_total(g, ["customer_id"], [F.col("month").asc_nulls_first()],
                      "revenue", "cumulative_revenue")
    return g.select("customer_id", "month", "revenue", "sale_count", "avg_ticket",
                    "cumulative_revenue")


def top_customers(staged: DataFrame, customers: DataFrame, days: int = 90, n: int = 10,
                  as_of: dt.date | None = None) -> DataFrame:
    """Top ``n`` known customers by revenue over ``days + 1`` dates.

    Without ``as_of`` the window ends at the latest sale date in the data
    (rows of unknown customers and far-future dates included); with it, the
    window is ``[as_of - days, as_of]`` and later rows are ignored.  Revenue is
    aggregated first, joined to the staged customers (which drops unknown
    and NULL ids before ranking), limited to ``n`` rows and only then ranked.
    """
    dated = staged.where(F.col("sale_date").isNotNull())
    if as_of is None:
        window = trailing_window(dated, "sale_date", days)
    else:
        window = trailing_window(dated, "sale_date", days, anchor=F.lit(as_of), upper_bound=True)
    revenue = window.groupBy("customer_id").agg(sum_money("amount").alias("window_revenue"))
    known = revenue.join(customers.select("customer_id", "name"), "customer_id")
    order: list[Column] = [F.col("window_revenue").desc(), F.col("customer_id").asc()]
    ranked = dense_rank_of_top(known, "window_revenue", order, n)
    return ranked.select("customer_id", "name", "window_revenue", "rank")


def daily_totals(raw_sales: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Amount and row count per calendar date of sold_at.

    Rows with NULL sold_at form one NULL-dated row unless ``since`` is given,
    in which case only dates on or after it appear.  The ``since`` filter is
    on the timestamp itself, so it reaches the Parquet scan.
    """
    src = raw_sales
    if since is not None:
        src = src.where(F.col("sold_at") >= F.lit(dt.datetime.combine(since, dt.time())))
    return (src.groupBy(to_day("sold_at").alias("sale_date"))
            .agg(F.sum(exact_product("quantity", "unit_price")).cast("decimal(18,2)")
                 .alias("total_amount"),
                 F.count(F.lit(1)).alias("sale_count")))


# Expected-result SQL (DuckDB) for the models above, over tables registered as views
# under their own names.  Averages use integer cents so that DuckDB's
# floating-point decimal division cannot move the last cent.
STAGE_SALES_SQL = """
SELECT sale_id, customer_id, CAST(sold_at AS DATE) AS sale_date,
       lower(trim(product, ' ')) AS product, nullif(quantity, 0) AS quantity, unit_price,
       CAST(coalesce(quantity, 0) * coalesce(unit_price, 0) AS DECIMAL(14,2)) AS amount
FROM raw_sales
"""

STAGE_CUSTOMERS_SQL = """
SELECT customer_id,
       array_to_string(list_transform(string_split(trim(coalesce(name, ''), ' '), ' '),
           lambda w: concat(CASE WHEN w[1] = 'ß' THEN 'Ss' ELSE upper(w[1]) END, lower(w[2:]))), ' ') AS name,
       CAST(signup_ts AS DATE) AS signup_date,
       lower(trim(channel, ' ')) AS channel
FROM raw_customers
"""

MONTHLY_REVENUE_SQL = f"""
WITH s AS ({STAGE_SALES_SQL})
SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY ALL
"""

MONTHLY_REVENUE_METRICS_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}),
g AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
         sum(amount) AS revenue, count(*) AS sale_count
  FROM s GROUP BY ALL)
SELECT customer_id, month, CAST(revenue AS DECIMAL(38,2)) AS revenue, sale_count,
       CAST(sign(revenue) * ((2 * abs(revenue * 100)::HUGEINT + sale_count) // (2 * sale_count))::DECIMAL(38,0)
            * 0.01 AS DECIMAL(14,2)) AS avg_ticket,
       CAST(sum(revenue) OVER (PARTITION BY customer_id ORDER BY month NULLS FIRST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM g
"""

TOP_CUSTOMERS_90D_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}), c AS ({STAGE_CUSTOMERS_SQL}),
w AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS window_revenue
      FROM s WHERE sale_date >= (SELECT max(sale_date) FROM s) - 90 GROUP BY customer_id),
k AS (SELECT w.customer_id, c.name, w.window_revenue FROM w JOIN c USING (customer_id)
      ORDER BY window_revenue DESC, customer_id LIMIT 10)
SELECT customer_id, name, window_revenue,
       CAST(dense_rank() OVER (ORDER BY window_revenue DESC) AS INTEGER) AS rank
FROM k
"""

TOP_CUSTOMERS_AS_OF_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}), c AS ({STAGE_CUSTOMERS_SQL}),
w AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS window_revenue
      FROM s WHERE sale_date BETWEEN DATE '2024-12-31' - 90 AND DATE '2024-12-31'
      GROUP BY customer_id),
k AS (SELECT w.customer_id, c.name, w.window_revenue FROM w JOIN c USING (customer_id)
      ORDER BY window_revenue DESC, customer_id LIMIT 10)
SELECT customer_id, name, window_revenue,
       CAST(dense_rank() OVER (ORDER BY window_revenue DESC) AS INTEGER) AS rank
FROM k
"""

DAILY_TOTALS_SQL = """
SELECT CAST(sold_at AS DATE) AS sale_date,
       CAST(sum(coalesce(quantity, 0) * coalesce(unit_price, 0)) AS DECIMAL(18,2)) AS total_amount,
       count(*) AS sale_count
FROM raw_sales GROUP BY 1
"""
