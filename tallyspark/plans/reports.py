"""Reports over the staged sales and customers.

Every report is a pure function of DataFrames.  Aggregations combine
map-side before their shuffle, so the hot customer (or any hot key) is reduced
to one partial row per task before it moves; windows run only after
aggregation, over rows whose count is bounded by customers × months or by
calendar days; global top-k lists are take-ordered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start, to_day
from tallyspark.functions.money import ratio_to_cents, sum_money
from tallyspark.functions.text import clean_code, text_length
from tallyspark.operators.ranking import dense_rank_global
from tallyspark.operators.relational import (
    dense_rank_of_top,
    lateral_split,
    running_total,
    top_n,
    top_n_per_group,
    trailing_window,
)
from tallyspark.plans.models import (
    DAILY_TOTALS_SQL,
    MONTHLY_REVENUE_SQL,
    STAGE_CUSTOMERS_SQL,
    STAGE_SALES_SQL,
    daily_totals,
    monthly_revenue,
)


def enriched_sales(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged sale lines of known customers with the customer's name and channel."""
    c = customers.select("customer_id", "name", "channel")
    return (staged.join(c, "customer_id")
            .select("sale_id", "customer_id", "name", "channel", "sale_date", "product", "amount"))


def customer_name_tokens(raw_customers: DataFrame) -> DataFrame:
    """One row per space-separated piece of each raw name (outer spaces removed,
    empty pieces kept), with its 1-based position."""
    base = raw_customers.select("customer_id", F.trim(F.coalesce("name", F.lit(""))).alias("_n"))
    return lateral_split(base, F.col("_n"), " ").select("customer_id", "ordinal", "token")


def late_arrival_profile(raw_sales: DataFrame) -> DataFrame:
    """Per sale day, rows landed before the sale, the same day, 1, 2 or 3+ days late."""
    lag = F.datediff(to_day("ingested_at"), to_day("sold_at"))
    return (raw_sales.where(F.col("sold_at").isNotNull())
            .groupBy(to_day("sold_at").alias("sale_date"))
            .agg(F.count_if(lag < 0).alias("early"),
                 F.count_if(lag == 0).alias("same_day"),
                 F.count_if(lag == 1).alias("one_day"),
                 F.count_if(lag == 2).alias("two_days"),
                 F.count_if(lag >= 3).alias("later")))


def reconcile_daily(actual: DataFrame, stored: DataFrame) -> DataFrame:
    """Days where a stored rollup and a recomputation disagree: 'missing'
    (recomputed only), 'extra' (stored only) or 'stale' (values differ)."""
    a = actual.where(F.col("sale_date").isNotNull()).select(
        "sale_date", F.col("total_amount").alias("actual_total"),
        F.col("sale_count").alias("actual_count"), F.lit(True).alias("_a"))
    s = stored.select("sale_date", F.col("total_amount").alias("stored_total"),
                      F.col("sale_count").alias("stored_count"), F.lit(True).alias("_s"))
    j = a.join(s, "sale_date", "full_outer")
    status = (F.when(F.col("_s").isNull(), "missing")
              .when(F.col("_a").isNull(), "extra")
              .when((F.col("stored_total") != F.col("actual_total"))
                    | (F.col("stored_count") != F.col("actual_count")), "stale"))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select("sale_date", "status", "stored_total", "actual_total",
                    "stored_count", "actual_count"))


def duplicate_sale_ids(raw_sales: DataFrame) -> DataFrame:
    """Sale ids on two or more rows, with row count, distinct versions and
    first/last landing time."""
    version = F.struct("customer_id", "sold_at", "product", "quantity", "unit_price")
    return (raw_sales.groupBy("sale_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(version).alias("versions"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("n_rows") > 1))


def orphan_sales(staged: DataFrame, raw_customers: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Sales of customer ids unknown to the customer table, per id, noting ids
    that a later customer delivery brings.  Sales are summed before the joins."""
    buyers = (staged.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n_rows"), sum_money("amount").alias("revenue"),
                   F.min("sale_date").alias("first_sale_date"),
                   F.max("sale_date").alias("last_sale_date")))
    # An anti-join would be pushed below the sums, where it meets every single sale.
    known = raw_customers.select("customer_id", F.lit(True).alias("_known"))
    orphans = buyers.join(known, "customer_id", "left").where(F.col("_known").isNull())
    later = arrivals.select("customer_id").distinct().withColumn("_later", F.lit(True))
    return (orphans.join(later, "customer_id", "left")
            .select("customer_id", "n_rows", "revenue", "first_sale_date", "last_sale_date",
                    F.coalesce("_later", F.lit(False)).alias("arrives_later")))


def inactive_customers(staged: DataFrame, customers: DataFrame, as_of: dt.date,
                       days: int = 90) -> DataFrame:
    """Known customers with no sale dated in [as_of - days, as_of], with their
    latest sale on or before as_of.

    A customer is inactive exactly when that latest sale is older than the
    window (or missing), so one aggregation and one join answer both parts.
    """
    last = (staged.where(F.col("sale_date") <= F.lit(as_of))
            .groupBy("customer_id").agg(F.max("sale_date").alias("last_sale_date")))
    return (customers.select("customer_id", "name")
            .join(last, "customer_id", "left")
            .where(F.col("last_sale_date").isNull()
                   | (F.col("last_sale_date") < F.date_sub(F.lit(as_of), days)))
            .select("customer_id", "name", "last_sale_date"))


def future_dated_sales(raw_sales: DataFrame) -> DataFrame:
    """Rows stamped as sold after they landed (they would push watermarks ahead)."""
    return (raw_sales.where(F.col("sold_at") > F.col("ingested_at"))
            .select("sale_id", "sold_at", "ingested_at"))


def corrected_amounts(landed: DataFrame) -> DataFrame:
    """Landed ids whose amount changed between deliveries: distinct amounts
    (NULL counts as one), first and latest amount and the change."""
    first = F.min(F.struct("landed_at", "amount"))
    latest = F.max(F.struct("landed_at", "amount"))
    g = (landed.groupBy("sale_id")
         .agg((F.count_distinct("amount")
               + F.max(F.col("amount").isNull().cast("int"))).alias("versions"),
              first.alias("_f"), latest.alias("_l")))
    return (g.where(F.col("versions") >= 2)
            .select("sale_id", F.col("versions").cast("long").alias("versions"),
                    F.col("_f.amount").alias("first_amount"),
                    F.col("_l.amount").alias("latest_amount"),
                    (F.col("_l.amount") - F.col("_f.amount")).cast("decimal(13,2)").alias("change")))


def product_name_normalization(raw_sales: DataFrame) -> DataFrame:
    """How many raw spellings (and rows) collapse into each normalized product."""
    return (raw_sales.where(F.col("product").isNotNull())
            .groupBy(clean_code("product").alias("product"))
            .agg(F.count_distinct("product").alias("raw_spellings"),
                 F.count(F.lit(1)).alias("n_rows")))


def _named_products(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("product").isNotNull() & (F.col("product") != ""))


def customer_product_list(staged: DataFrame) -> DataFrame:
    """Each customer's distinct products, sorted by code point and joined by '|'."""
    g = (_named_products(staged).where(F.col("customer_id").isNotNull())
         .groupBy("customer_id").agg(F.array_sort(F.collect_set("product")).alias("_p")))
    return g.select("customer_id", F.array_join("_p", "|").alias("products"),
                    F.size("_p").cast("long").alias("product_count"))


def customer_revenue_rank(staged: DataFrame) -> DataFrame:
    """All-time revenue of every buying customer with its dense rank.

    The rank is computed over the distinct revenue values in ordered buckets,
    never in a single partition."""
    rev = (staged.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(sum_money("amount").alias("revenue")))
    return dense_rank_global(rev, "revenue").select("customer_id", "revenue", "rank")


def daily_running_revenue(staged: DataFrame) -> DataFrame:
    """Revenue per sale day and the running total since the first day.

    The running window sees one row per calendar day, a set bounded by the
    calendar rather than by the data volume."""
    days = (staged.where(F.col("sale_date").isNotNull())
            .groupBy("sale_date").agg(sum_money("amount").alias("revenue")))
    return running_total(days, [], [F.col("sale_date")], "revenue", "cumulative_revenue")


def top_days_by_revenue(raw_sales: DataFrame, n: int = 10) -> DataFrame:
    days = daily_totals(raw_sales).where(F.col("sale_date").isNotNull())
    return top_n(days, [F.col("total_amount").desc(), F.col("sale_date").asc()], n)


def _customer_months(staged: DataFrame) -> DataFrame:
    """One row per buyer and sale month, so that joins to customers never move
    a hot buyer's single sales."""
    return (staged.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", month_start("sale_date").alias("month"))
            .agg(sum_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sale_count")))


def channel_monthly_revenue(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, sale rows and distinct buyers per staged channel and month."""
    return (_customer_months(staged).join(customers.select("customer_id", "channel"), "customer_id")
            .groupBy("channel", "month")
            .agg(sum_money("revenue").alias("revenue"),
                 F.sum("sale_count").alias("sale_count"),
                 F.count_distinct("customer_id").alias("customers")))


def _month_number(c: str):
    return F.year(c) * 12 + F.month(c)


def signup_cohort_revenue(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and active customers per sign-up month and months since sign-up."""
    c = customers.select("customer_id", "signup_date").where(F.col("signup_date").isNotNull())
    j = _customer_months(staged.where(F.col("sale_date").isNotNull())).join(c, "customer_id")
    return (j.groupBy(month_start("signup_date").alias("cohort_month"),
                      (_month_number("month") - _month_number("signup_date"))
                      .cast("int").alias("months_since"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 sum_money("revenue").alias("revenue")))


def top_products(staged: DataFrame, days: int = 90, n: int = 10) -> DataFrame:
    """Top products by revenue over the days ending at the latest sale date.
    The anchor counts every dated row; unnamed products are dropped after."""
    window = trailing_window(staged.where(F.col("sale_date").isNotNull()), "sale_date", days)
    rev = (_named_products(window).groupBy("product")
           .agg(sum_money("amount").alias("window_revenue")))
    ranked = dense_rank_of_top(rev, "window_revenue",
                               [F.col("window_revenue").desc(), F.col("product").asc()], n)
    return ranked.select("product", "window_revenue", "rank")


def customer_lifetime_summary(staged: DataFrame) -> DataFrame:
    g = (staged.where(F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.min("sale_date").alias("first_sale_date"),
              F.max("sale_date").alias("last_sale_date"),
              F.count(F.lit(1)).alias("sale_count"),
              sum_money("amount").alias("revenue"),
              F.count_distinct(month_start("sale_date")).alias("active_months")))
    return g.select("customer_id", "first_sale_date", "last_sale_date", "sale_count", "revenue",
                    ratio_to_cents("revenue", "sale_count").alias("avg_ticket"), "active_months")


def monthly_top_customers(staged: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue customers of every month (ties broken by id)."""
    m = monthly_revenue(staged).where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
    top = top_n_per_group(m, ["month"], [F.col("revenue").desc(), F.col("customer_id").asc()], n)
    return top.select("month", "place", "customer_id", "revenue")


def product_monthly_revenue(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("product", month_start("sale_date").alias("month"))
            .agg(sum_money("amount").alias("revenue"),
                 F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("units"),
                 F.count(F.lit(1)).alias("sale_rows")))


def sales_global_stats(staged: DataFrame) -> DataFrame:
    return staged.agg(F.count(F.lit(1)).alias("row_count"),
                      F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"))


def recent_sales_count(staged: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Staged sales dated on or after ``as_of - days``; no upper bound."""
    return (staged.where(F.col("sale_date") >= F.date_sub(F.lit(as_of), days))
            .agg(F.count(F.lit(1)).alias("recent_sales")))


def over_length_values(raw_customers: DataFrame, raw_sales: DataFrame,
                       limits: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Text values longer than their declared limit, per (table, column, id, length).

    ``limits`` holds (table_name, column_name, max_chars) for the two tables."""
    frames = {"raw_customers": (raw_customers, "customer_id"), "raw_sales": (raw_sales, "sale_id")}
    parts = []
    for table, column, limit in limits:
        df, key = frames[table]
        n = text_length(column)
        parts.append(df.where(n > limit).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).alias("row_id"), n.cast("int").alias("length")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("table_name", "column_name", "row_id", "length")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def approx_daily_active_customers(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per sale day."""
    return (staged.where(F.col("sale_date").isNotNull())
            .groupBy("sale_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("active_customers")))


def approx_ticket_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the line amount per month
    (Greenwald-Khanna sketches merged across tasks; rank error 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    g = (staged.where(F.col("sale_date").isNotNull())
         .groupBy(month_start("sale_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")))
    return g.select("month", "n_rows", F.col("_q")[0].cast("decimal(14,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(14,2)").alias("p90"))


def approx_top_products(staged: DataFrame, share: float = 0.015) -> DataFrame:
    """Products holding at least ``share`` of the named sale rows.

    Row counts per product are combined map-side, so the per-product counts
    are exact at the cost of one small shuffle; reporting every product at or
    above the share makes the list a heavy-hitter report with no estimation
    error.
    """
    named = _named_products(staged)
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("product").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def latest_days(daily: DataFrame, n: int = 20) -> DataFrame:
    return top_n(daily, [F.col("sale_date").desc()], n)


def day_loaded(daily: DataFrame, as_of: dt.date) -> DataFrame:
    return (daily.where(F.col("sale_date") == F.lit(as_of))
            .agg((F.count(F.lit(1)) > 0).cast("int").alias("day_loaded")))



# Expected-result SQL (DuckDB) for the exact reports, over tables registered as
# views under their own names.

_AVG_CENTS = ("CAST(sign({s}) * ((2 * abs({s} * 100)::HUGEINT + {n}) // (2 * {n}))::DECIMAL(38,0)"
              " * 0.01 AS DECIMAL(14,2))")

ENRICHED_SALES_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}), c AS ({STAGE_CUSTOMERS_SQL})
SELECT s.sale_id, s.customer_id, c.name, c.channel, s.sale_date, s.product, s.amount
FROM s JOIN c USING (customer_id)
"""

CUSTOMER_NAME_TOKENS_SQL = """
WITH p AS (SELECT customer_id, string_split(trim(coalesce(name, ''), ' '), ' ') AS parts
           FROM raw_customers)
SELECT customer_id, CAST(unnest(generate_series(1, len(parts))) AS INTEGER) AS ordinal,
       unnest(parts) AS token
FROM p
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (SELECT CAST(sold_at AS DATE) AS sale_date,
                  CAST(ingested_at AS DATE) - CAST(sold_at AS DATE) AS lag
           FROM raw_sales WHERE sold_at IS NOT NULL)
SELECT sale_date, count(*) FILTER (WHERE lag < 0) AS early,
       count(*) FILTER (WHERE lag = 0) AS same_day, count(*) FILTER (WHERE lag = 1) AS one_day,
       count(*) FILTER (WHERE lag = 2) AS two_days, count(*) FILTER (WHERE lag >= 3) AS later
FROM r GROUP BY sale_date
"""

RECONCILE_DAILY_SALES_SQL = f"""
WITH a AS (SELECT * FROM ({DAILY_TOTALS_SQL}) WHERE sale_date IS NOT NULL),
j AS (SELECT coalesce(a.sale_date, d.sale_date) AS sale_date,
             CASE WHEN d.sale_date IS NULL THEN 'missing'
                  WHEN a.sale_date IS NULL THEN 'extra'
                  WHEN d.total_amount <> a.total_amount OR d.sale_count <> a.sale_count THEN 'stale'
             END AS status,
             d.total_amount AS stored_total, a.total_amount AS actual_total,
             d.sale_count AS stored_count, a.sale_count AS actual_count
      FROM a FULL OUTER JOIN daily_sales d ON a.sale_date = d.sale_date)
SELECT * FROM j WHERE status IS NOT NULL
"""

DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, count(*) AS n_rows,
       count(DISTINCT (customer_id, sold_at, product, quantity, unit_price)) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_sales GROUP BY sale_id HAVING count(*) > 1
"""

ORPHAN_SALES_SQL = f"""
WITH s AS ({STAGE_SALES_SQL})
SELECT customer_id, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       customer_id IN (SELECT customer_id FROM customer_arrivals) AS arrives_later
FROM s
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers)
GROUP BY customer_id
"""

INACTIVE_CUSTOMERS_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}), c AS ({STAGE_CUSTOMERS_SQL})
SELECT c.customer_id, c.name,
       (SELECT max(sale_date) FROM s WHERE s.customer_id = c.customer_id
          AND s.sale_date <= DATE '2024-12-31') AS last_sale_date
FROM c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = c.customer_id
                  AND s.sale_date BETWEEN DATE '2024-12-31' - 90 AND DATE '2024-12-31')
"""

FUTURE_DATED_SALES_SQL = """
SELECT sale_id, sold_at, ingested_at FROM raw_sales WHERE sold_at > ingested_at
"""

CORRECTED_AMOUNTS_REPORT_SQL = """
WITH g AS (
  SELECT sale_id,
         count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS versions
  FROM landed_sales GROUP BY sale_id),
f AS (SELECT sale_id, amount, row_number() OVER (PARTITION BY sale_id
             ORDER BY landed_at, amount NULLS FIRST) AS rn FROM landed_sales),
l AS (SELECT sale_id, amount, row_number() OVER (PARTITION BY sale_id
             ORDER BY landed_at DESC, amount DESC NULLS LAST) AS rn FROM landed_sales)
SELECT g.sale_id, CAST(g.versions AS BIGINT) AS versions, f.amount AS first_amount,
       l.amount AS latest_amount, CAST(l.amount - f.amount AS DECIMAL(13,2)) AS change
FROM g JOIN f ON f.sale_id = g.sale_id AND f.rn = 1
       JOIN l ON l.sale_id = g.sale_id AND l.rn = 1
WHERE g.versions >= 2
"""

PRODUCT_NAME_NORMALIZATION_SQL = """
SELECT lower(trim(product, ' ')) AS product, count(DISTINCT product) AS raw_spellings,
       count(*) AS n_rows
FROM raw_sales WHERE product IS NOT NULL GROUP BY 1
"""

CUSTOMER_PRODUCT_LIST_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}),
d AS (SELECT DISTINCT customer_id, product FROM s
      WHERE customer_id IS NOT NULL AND product IS NOT NULL AND product <> '')
SELECT customer_id, string_agg(product, '|' ORDER BY product COLLATE "C") AS products,
       count(*) AS product_count
FROM d GROUP BY customer_id
"""

CUSTOMER_REVENUE_RANK_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}),
r AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM s
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM r
"""

DAILY_RUNNING_REVENUE_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}),
d AS (SELECT sale_date, sum(amount) AS revenue FROM s WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT sale_date, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY sale_date) AS DECIMAL(38,2)) AS cumulative_revenue
FROM d
"""

TOP_DAYS_BY_REVENUE_SQL = f"""
SELECT * FROM ({DAILY_TOTALS_SQL}) WHERE sale_date IS NOT NULL
ORDER BY total_amount DESC, sale_date LIMIT 10
"""

CHANNEL_MONTHLY_REVENUE_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL})
SELECT channel, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS sale_count,
       count(DISTINCT customer_id) AS customers
FROM e GROUP BY 1, 2
"""

SIGNUP_COHORT_REVENUE_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}), c AS ({STAGE_CUSTOMERS_SQL})
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       CAST((year(s.sale_date) * 12 + month(s.sale_date))
            - (year(c.signup_date) * 12 + month(c.signup_date)) AS INTEGER) AS months_since,
       count(DISTINCT s.customer_id) AS customers, CAST(sum(s.amount) AS DECIMAL(38,2)) AS revenue
FROM s JOIN c USING (customer_id)
WHERE c.signup_date IS NOT NULL AND s.sale_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_90D_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}),
w AS (SELECT product, CAST(sum(amount) AS DECIMAL(38,2)) AS window_revenue FROM s
      WHERE sale_date >= (SELECT max(sale_date) FROM s) - 90
        AND product IS NOT NULL AND product <> ''
      GROUP BY product),
k AS (SELECT * FROM w ORDER BY window_revenue DESC, product COLLATE "C" LIMIT 10)
SELECT product, window_revenue,
       CAST(dense_rank() OVER (ORDER BY window_revenue DESC) AS INTEGER) AS rank
FROM k
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH s AS ({STAGE_SALES_SQL}),
g AS (SELECT customer_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
             count(*) AS sale_count, sum(amount) AS revenue,
             count(DISTINCT date_trunc('month', sale_date)) AS active_months
      FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, first_sale_date, last_sale_date, sale_count,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {_AVG_CENTS.format(s="revenue", n="sale_count")} AS avg_ticket, active_months
FROM g
"""

MONTHLY_TOP_CUSTOMERS_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month
             ORDER BY revenue DESC, customer_id) AS INTEGER) AS place, customer_id, revenue
      FROM m WHERE customer_id IS NOT NULL AND month IS NOT NULL)
SELECT * FROM r WHERE place <= 5
"""

PRODUCT_MONTHLY_REVENUE_SQL = f"""
WITH s AS ({STAGE_SALES_SQL})
SELECT product, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, count(*) AS sale_rows
FROM s GROUP BY 1, 2
"""

SALES_GLOBAL_STATS_SQL = f"""
WITH s AS ({STAGE_SALES_SQL})
SELECT count(*) AS row_count, min(sale_date) AS min_date, max(sale_date) AS max_date FROM s
"""

RECENT_SALES_COUNT_SQL = f"""
WITH s AS ({STAGE_SALES_SQL})
SELECT count(*) AS recent_sales FROM s WHERE sale_date >= DATE '2024-12-31' - 90
"""

OVER_LENGTH_VALUES_SQL = """
WITH v AS (
  SELECT 'raw_customers' AS table_name, 'name' AS column_name, customer_id AS row_id,
         length(rtrim(name, ' ')) AS length, 100 AS lim FROM raw_customers
  UNION ALL
  SELECT 'raw_customers', 'channel', customer_id, length(rtrim(channel, ' ')), 50 FROM raw_customers
  UNION ALL
  SELECT 'raw_sales', 'product', sale_id, length(rtrim(product, ' ')), 100 FROM raw_sales)
SELECT table_name, column_name, row_id, CAST(length AS INTEGER) AS length, count(*) AS n_rows
FROM v WHERE length > lim GROUP BY 1, 2, 3, 4
"""

LATEST_DAYS_SQL = """
SELECT * FROM daily_sales ORDER BY sale_date DESC LIMIT 20
"""

DAY_LOADED_SQL = """
SELECT CAST(count(*) > 0 AS INTEGER) AS day_loaded FROM daily_sales
WHERE sale_date = DATE '2024-12-20'
"""
