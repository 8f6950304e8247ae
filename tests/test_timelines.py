"""Reports that follow customers over time.  All rows here are made up for the tests."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.jobs import timelines as jobs
from tallyspark.operators.relational import running_total_by_block
from tallyspark.plans import customers
from tests.oracle import assert_same

D, t = decimal.Decimal, dt.datetime
CASES = [(jobs.customer_history, jobs.CUSTOMER_HISTORY_SQL), (jobs.sales_with_customer_record, jobs.SALES_WITH_CUSTOMER_RECORD_SQL),
         (jobs.running_revenue_per_sale, jobs.RUNNING_REVENUE_PER_SALE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


def test_history_with_copies_ties_and_equal_records(spark):
    base = [(1, "a", None, None), (2, None, None, None)]
    changes = [(1, "a", None, None, t(2024, 1, 1)), (1, "b", None, None, t(2024, 3, 1)), (1, "b", None, None, t(2024, 3, 1)),
               (1, "a", None, None, t(2024, 2, 1)), (3, "x", None, None, t(2024, 1, 5))]
    arrivals = [(1, "c", None, None, t(2024, 3, 1)), (3, None, None, None, t(2024, 1, 6))]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in
              ((base, schemas.RAW_CUSTOMERS), (changes, schemas.CUSTOMER_ARRIVALS), (arrivals, schemas.CUSTOMER_ARRIVALS))]
    got = {(r.customer_id, r.name, r.valid_from, r.valid_to) for r in customers.customer_history(*frames).collect()}
    assert got == {(1, "a", None, t(2024, 3, 1)), (1, "b", t(2024, 3, 1), None), (2, None, None, None),
                   (3, "x", t(2024, 1, 5), t(2024, 1, 6)), (3, None, t(2024, 1, 6), None)}


def test_record_valid_at_the_sale_equals_brute_force(spark):
    draw = random.Random(1)
    times = [t(1900, 1, 1), t(2031, 1, 1), None] + [t(2023, 11, 28) + dt.timedelta(hours=12 * i) for i in range(200)]
    history = []
    for customer in range(12):
        cuts = sorted(draw.sample(times[3:], draw.randint(1, 6)))
        cuts = ([None] if customer % 2 else []) + cuts
        history += [(customer, a, b, f"{customer}/{a}", None, "web") for a, b in zip(cuts, cuts[1:] + [None])]
    sales = [(i, draw.choice([1, 1, 1, 2, 3, 4, 99, None]), draw.choice(times)) for i in range(3000)]
    record = "customer_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, name string, signup_ts timestamp_ntz, channel string"
    got = customers.with_valid_record(spark.createDataFrame(sales, "sale_id long, customer_id long, sold_at timestamp_ntz"), spark.createDataFrame(history, record))

    def valid(customer, at):
        found = [h[3] for h in history if at and h[0] == customer and (h[1] is None or h[1] <= at) and (h[2] is None or at < h[2])]
        return found[0] if found else None

    assert sorted((r.sale_id, r.name, r.customer_known) for r in got.collect()) == [(i, valid(c, at), valid(c, at) is not None) for i, c, at in sales]
    none = customers.with_valid_record(spark.createDataFrame(sales, "sale_id long, customer_id long, sold_at timestamp_ntz"), spark.createDataFrame([], record))
    assert none.where("not customer_known").count() == len(sales)


def test_busy_customer_is_totalled_by_many_tasks(spark, small_dir):
    sales = spark.range(20_000).selectExpr("id as sale_id", "if(id % 3 = 0, null, 7) as customer_id", "cast(1.5 as decimal(14,2)) as amount",
                                           "timestamp_ntz'2024-01-01' + make_dt_interval(cast(id % 400 as int), 0, 0, cast(id % 2 as int)) as sold_at")
    total = running_total_by_block(sales, "customer_id", F.to_date("sold_at"), ["sold_at"], "amount", "total")
    window = sales.selectExpr("*", "cast(sum(amount) over (partition by customer_id order by sold_at) as decimal(38,2)) as total")
    assert total.exceptAll(window).isEmpty() and total.count() == 20_000
    with_task = total.where("customer_id = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(with_task) > 1 and max(r["count"] for r in with_task) < 10_000


def test_buyers_are_close_to_the_exact_count(spark, medium_dir):
    from tallyspark.jobs import inputs

    sales = [(r.day, r.customer_id) for r in inputs.raw_sales(spark, medium_dir).where("sold_at is not null")
             .select(F.to_date("sold_at").alias("day"), "customer_id").distinct().collect()]
    got = {r.sale_date: r for r in jobs.buyers_in_period(spark, medium_dir).collect()}
    assert got.keys() == {day for day, _ in sales}
    for day in sorted(got)[::40]:
        exact = {c for d, c in sales if d <= day and c is not None}
        recent = {c for d, c in sales if day - dt.timedelta(days=90) <= d <= day and c is not None}
        assert abs(got[day].buyers_to_date - len(exact)) <= max(1, 0.05 * len(exact))
        assert abs(got[day].buyers_90d - len(recent)) <= max(1, 0.05 * len(recent))
