"""Jobs that keep stored tables current: newer customer records, corrected and
late sales, hourly deliveries, the rollup by channel, monthly revenue, a rollup
set up from nothing, and all feeds brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.jobs import inputs
from tallyspark.jobs.loads import CUTOFF, NOW, UPSERT_BY_ID_SQL, daily_state, releases_snapshots
from tallyspark.operators.bucketed import create_bucketed, upsert_bucketed
from tallyspark.plans import consolidated, corrections, customers, daily, deliveries, models, revenue_upkeep, views
from tallyspark.plans import landed as L
from tallyspark.sources.tables import append_rows, publish, read_or_empty, source_path
from tallyspark.workspace import new_run_dir

#: Buckets of the sales table; a table of many terabytes needs thousands.
SALE_BUCKETS = 16


@releases_snapshots
def customer_arrivals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two deliveries of customer records so that the latest-landed values stay."""
    path = f"{new_run_dir(spark, 'customer_arrivals_upsert')}/customers"
    start = inputs.raw_customers(spark, data_dir).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    publish(start, path, schemas.CUSTOMER_ARRIVALS)
    customers.merge_deliveries(spark, inputs.read_input(spark, data_dir, "customer_changes"), path)
    customers.merge_deliveries(spark, inputs.customer_arrivals(spark, data_dir), path)
    return read_or_empty(spark, path, schemas.CUSTOMER_ARRIVALS)


@releases_snapshots
def apply_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected sales into the loaded ones; return the daily totals that follow."""
    run_dir = new_run_dir(spark, "apply_sale_corrections")
    sales, totals = f"{run_dir}/loaded_sales", f"{run_dir}/day_totals"
    corrections.load_sales(spark, inputs.landed_sales(spark, data_dir), sales, totals)
    corrections.apply_corrections(spark, inputs.read_input(spark, data_dir, "sale_corrections"), sales, totals)
    return read_or_empty(spark, totals, corrections.DAY_TOTALS)


@releases_snapshots
def daily_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs of the daily rollup by customer channel."""
    run_dir = new_run_dir(spark, "daily_sales_by_channel")
    path, control_path = f"{run_dir}/channel_sales", f"{run_dir}/load_control"
    sales = inputs.raw_sales(spark, data_dir)
    staged = models.stage_customers(inputs.raw_customers(spark, data_dir))
    daily.daily_by_channel(spark, sales.where(F.col("ingested_at") < F.lit(CUTOFF)), staged, path, control_path, CUTOFF)
    daily.daily_by_channel(spark, sales, staged, path, control_path, NOW)
    return read_or_empty(spark, path, schemas.CHANNEL_SALES)


@releases_snapshots
def daily_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the daily rollup up from nothing, then load again after more sales have landed."""
    run_dir = new_run_dir(spark, "daily_first_run")
    sales = inputs.raw_sales(spark, data_dir)
    early = F.coalesce(F.col("ingested_at") < F.lit(CUTOFF), F.lit(False))
    daily.set_up_and_load(spark, sales.where(early), run_dir, CUTOFF)
    append_rows(sales.where(~early), f"{run_dir}/sales")
    daily.set_up_and_load(spark, sales.where(early), run_dir, NOW)
    return read_or_empty(spark, f"{run_dir}/daily_sales", schemas.DAILY_SALES)


@releases_snapshots
def repair_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the days for which sales have landed since the last load."""
    _, daily_path, control_path = daily_state(spark, data_dir, "repair_late_days")
    daily.repair_late_days(spark, inputs.raw_sales(spark, data_dir), daily_path, control_path, NOW)
    return read_or_empty(spark, daily_path, schemas.DAILY_SALES)


@releases_snapshots
def load_hourly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed feed in two runs; each hour's delivery is taken whole or refused."""
    run_dir = new_run_dir(spark, "load_hourly_deliveries")
    path, log_path = f"{run_dir}/loaded_sales", f"{run_dir}/deliveries"
    landed = inputs.landed_sales(spark, data_dir)
    deliveries.load_deliveries(spark, landed.where(F.col("landed_at") < F.lit(CUTOFF)), path, log_path)
    deliveries.load_deliveries(spark, landed, path, log_path)
    return deliveries.delivery_report(spark, path, log_path)


@releases_snapshots
def merge_bucketed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole landed feed by id into the sales as of the cutoff, a table bucketed by id that stays where it lies."""
    path = f"{new_run_dir(spark, 'merge_bucketed_sales')}/loaded_sales"
    table = f"loaded_sales_{path.split('-')[-1].split('/')[0]}"
    early, every = (L.clean_source(inputs.landed_sales(spark, data_dir), as_of) for as_of in (CUTOFF, None))
    for source in (early, every):
        L.check_source(source)
    create_bucketed(L.with_partition(early.rows), table, path, L.KEY, L.PARTITION, SALE_BUCKETS)
    upsert_bucketed(spark, table, L.with_partition(every.rows), L.KEY, L.PARTITION)
    return spark.table(table).select(*L.COLUMNS)


@releases_snapshots
def monthly_revenue_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue as of the cutoff, then bring in the sales landed since."""
    path = f"{new_run_dir(spark, 'monthly_revenue_upkeep')}/monthly_revenue"
    for clock in (CUTOFF, NOW):
        revenue_upkeep.add_landed_sales(spark, inputs.raw_sales(spark, data_dir), path, clock)
    return read_or_empty(spark, path, revenue_upkeep.TABLE).drop("part")


@releases_snapshots
def consolidate_sale_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all sale and customer feeds together; return revenue by month and channel."""
    run_dir = new_run_dir(spark, "consolidate_sale_feeds")
    sales, known = f"{run_dir}/sales", f"{run_dir}/customers"
    changes, corrected = (inputs.read_input(spark, data_dir, name) for name in ("customer_changes", "sale_corrections"))
    consolidated.merge_customers(spark, inputs.raw_customers(spark, data_dir), [changes, inputs.customer_arrivals(spark, data_dir)], known)
    consolidated.merge_sales(spark, inputs.landed_sales(spark, data_dir), corrected, inputs.unnumbered_sales(spark, data_dir), sales)
    return consolidated.revenue_by_channel(L.read_target(spark, sales), read_or_empty(spark, known, schemas.CUSTOMER_ARRIVALS))


def top_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month history of the current top 10 customers, over the SQL views."""
    return views.top_customer_history(spark, source_path(data_dir, "raw_sales"), source_path(data_dir, "raw_customers"))


# Expected-result SQL (DuckDB) for the jobs above.
CUSTOMER_ARRIVALS_UPSERT_SQL = """
WITH delivered AS (
  SELECT customer_id, name, signup_ts, channel, landed_at, 1 AS turn FROM customer_changes
  UNION ALL SELECT customer_id, name, signup_ts, channel, landed_at, 2 FROM customer_arrivals
  UNION ALL SELECT customer_id, name, signup_ts, channel, NULL, 0 FROM raw_customers)
SELECT customer_id, name, signup_ts, channel, landed_at FROM delivered
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST, turn) = 1
"""

_MERGED_SALES_SQL = """
s AS (
  SELECT * FROM landed_sales WHERE customer_id + product_id IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC, sale_date DESC, amount DESC, customer_id DESC, product_id DESC) = 1),
c AS (
  SELECT * FROM sale_corrections WHERE customer_id + product_id IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC, sale_date DESC, amount DESC, customer_id DESC, product_id DESC) = 1),
merged AS (SELECT * FROM c UNION ALL SELECT * FROM s WHERE sale_id NOT IN (SELECT sale_id FROM c))
"""

APPLY_SALE_CORRECTIONS_SQL = f"""
WITH {_MERGED_SALES_SQL},
altered AS (
  SELECT s.sale_date AS old_day, c.sale_date AS new_day FROM c LEFT JOIN s USING (sale_id)
  WHERE (s.customer_id, s.product_id, s.sale_date, s.amount) IS DISTINCT FROM (c.customer_id, c.product_id, c.sale_date, c.amount))
SELECT sale_date, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, count(*) AS sale_count,
       sale_date IN (SELECT new_day FROM altered UNION SELECT old_day FROM altered WHERE old_day IS NOT NULL) AS changed
FROM merged GROUP BY sale_date
"""

DAILY_SALES_BY_CHANNEL_SQL = f"""
WITH s AS (
  SELECT CAST(sold_at AS DATE) AS sale_date, lower(trim(channel, ' ')) AS channel, ingested_at,
         coalesce(quantity, 0) * coalesce(unit_price, 0) AS amount
  FROM raw_sales LEFT JOIN raw_customers USING (customer_id) WHERE sold_at IS NOT NULL),
w AS (SELECT coalesce(max(sale_date), DATE '1900-01-01') - 1 AS since FROM s WHERE ingested_at < TIMESTAMP '{CUTOFF}'),
runs AS (
  SELECT s.*, TIMESTAMP '{NOW}' AS last_loaded_at FROM s, w WHERE sale_date >= since
  UNION ALL SELECT s.*, TIMESTAMP '{CUTOFF}' FROM s, w WHERE sale_date < since AND ingested_at < TIMESTAMP '{CUTOFF}')
SELECT sale_date, channel, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount, count(*) AS sale_count, last_loaded_at
FROM runs GROUP BY sale_date, channel, last_loaded_at
"""

DAILY_FIRST_RUN_SQL = f"""
WITH s AS ({DAILY_SALES_BY_CHANNEL_SQL})
SELECT sale_date, CAST(sum(total_amount) AS DECIMAL(18,2)) AS total_amount, CAST(sum(sale_count) AS BIGINT) AS sale_count, last_loaded_at
FROM s GROUP BY sale_date, last_loaded_at
"""

REPAIR_LATE_DAYS_SQL = f"""
WITH t AS (SELECT coalesce(max(updated_at), TIMESTAMP '1900-01-01') AS since FROM load_control WHERE pipeline = 'daily_sales'),
days AS ({models.DAILY_TOTALS_SQL}),
late AS (SELECT DISTINCT CAST(sold_at AS DATE) AS sale_date FROM raw_sales, t WHERE ingested_at >= since AND sold_at IS NOT NULL)
SELECT sale_date, total_amount, sale_count, TIMESTAMP '{NOW}' AS last_loaded_at FROM days SEMI JOIN late USING (sale_date)
UNION ALL SELECT sale_date, total_amount, sale_count, last_loaded_at FROM daily_sales ANTI JOIN late USING (sale_date)
"""

TOP_CUSTOMER_HISTORY_SQL = f"""
SELECT m.customer_id, m.month, t.name, t.rank, m.revenue, m.sale_count, m.avg_ticket, m.cumulative_revenue
FROM ({models.MONTHLY_REVENUE_METRICS_SQL}) m JOIN ({models.TOP_CUSTOMERS_90D_SQL}) t USING (customer_id)
"""

MERGE_BUCKETED_SALES_SQL = UPSERT_BY_ID_SQL

LOAD_HOURLY_DELIVERIES_SQL = """
WITH s AS (
  SELECT date_trunc('hour', landed_at) AS delivery, sale_id, count(*) AS n,
         count(*) FILTER (customer_id IS NULL OR product_id IS NULL OR sale_date IS NULL OR amount IS NULL) > 0
           OR count(DISTINCT (customer_id, product_id, sale_date, amount)) > 1 AS broken
  FROM landed_sales GROUP BY ALL),
d AS (SELECT delivery, CAST(sum(n) AS BIGINT) AS row_count, bool_or(broken) AS refused FROM s GROUP BY delivery),
f AS (SELECT sale_id, min(delivery) AS delivery FROM s JOIN d USING (delivery) WHERE NOT refused GROUP BY sale_id)
SELECT delivery, row_count, refused, count(sale_id) AS rows_appended FROM d LEFT JOIN f USING (delivery) GROUP BY ALL
"""

MONTHLY_REVENUE_UPKEEP_SQL = f"""
WITH now AS ({models.MONTHLY_REVENUE_METRICS_SQL}),
early AS ({models.MONTHLY_REVENUE_METRICS_SQL.replace("FROM raw_sales", f"FROM raw_sales WHERE ingested_at < TIMESTAMP '{CUTOFF}'")})
SELECT now.*, CASE WHEN early.sale_count IS NULL OR (now.revenue, now.sale_count, now.avg_ticket, now.cumulative_revenue)
                        IS DISTINCT FROM (early.revenue, early.sale_count, early.avg_ticket, early.cumulative_revenue)
                   THEN TIMESTAMP '{NOW}' ELSE TIMESTAMP '{CUTOFF}' END AS updated_at
FROM now LEFT JOIN early ON now.customer_id IS NOT DISTINCT FROM early.customer_id AND now.month IS NOT DISTINCT FROM early.month
"""

CONSOLIDATE_SALE_FEEDS_SQL = f"""
WITH {_MERGED_SALES_SQL},
lines AS (SELECT DISTINCT batch_id, line_no, customer_id, sale_date, amount FROM unnumbered_sales WHERE customer_id IS NOT NULL),
sales AS (SELECT customer_id, sale_date, amount FROM merged UNION ALL SELECT customer_id, sale_date, amount FROM lines)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, lower(trim(channel, ' ')) AS channel,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sale_count, count(DISTINCT customer_id) AS buyers
FROM sales LEFT JOIN ({CUSTOMER_ARRIVALS_UPSERT_SQL}) USING (customer_id)
GROUP BY ALL
"""
