"""Jobs that keep stored tables current, compared with SQL stating their results."""

import datetime as dt
import decimal

import pytest

from tallyspark import schemas
from tallyspark.jobs import upkeep as jobs
from tallyspark.operators import bucketed
from tallyspark.operators.contracts import ContractViolation
from tallyspark.plans import consolidated, corrections, customers, repairs, views
from tallyspark.plans import landed as L
from tallyspark.sources.tables import read_or_empty
from tallyspark.workspace import new_run_dir
from tests.oracle import assert_same

D = decimal.Decimal
d, t = dt.date, dt.datetime
CASES = [
    (jobs.customer_arrivals_upsert, jobs.CUSTOMER_ARRIVALS_UPSERT_SQL),
    (jobs.apply_sale_corrections, jobs.APPLY_SALE_CORRECTIONS_SQL),
    (jobs.daily_sales_by_channel, jobs.DAILY_SALES_BY_CHANNEL_SQL),
    (jobs.daily_first_run, jobs.DAILY_FIRST_RUN_SQL),
    (jobs.repair_late_days, jobs.REPAIR_LATE_DAYS_SQL),
    (jobs.top_customer_history, jobs.TOP_CUSTOMER_HISTORY_SQL),
    (jobs.merge_bucketed_sales, jobs.MERGE_BUCKETED_SALES_SQL),
    (jobs.load_hourly_deliveries, jobs.LOAD_HOURLY_DELIVERIES_SQL),
    (jobs.monthly_revenue_upkeep, jobs.MONTHLY_REVENUE_UPKEEP_SQL),
    (jobs.consolidate_sale_feeds, jobs.CONSOLIDATE_SALE_FEEDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job", [c[0] for c in CASES if c[0] is not jobs.merge_bucketed_sales], ids=lambda job: job.__name__)
def test_jobs_run_on_odd_rows(spark, data_root, job):
    assert job(spark, f"{data_root}/odd").count() > 0


def test_older_delivery_never_replaces_a_newer_one(spark):
    # Made-up records: customer 1 is delivered out of order, 2 at the time already stored.
    path = f"{new_run_dir(spark, 'test_deliveries')}/customers"
    first = [(1, "new", None, "web", t(2024, 5, 2)), (2, "kept", None, None, t(2024, 5, 1)), (3, "only", None, None, t(2024, 1, 1))]
    second = [(1, "old", None, "web", t(2024, 5, 1)), (2, "same time", None, None, t(2024, 5, 1)), (3, None, None, None, t(2024, 1, 2))]
    for rows in (first, second, second):
        customers.merge_deliveries(spark, spark.createDataFrame(rows, schemas.CUSTOMER_ARRIVALS), path)
        got = {r.customer_id: r.name for r in read_or_empty(spark, path, schemas.CUSTOMER_ARRIVALS).collect()}
    assert got == {1: "new", 2: "kept", 3: None}


def test_moved_sale_changes_both_days(spark):
    # Made-up sales: 1 moves from a day that it leaves empty, 2 stays, 3 is new, 4 lacks its amount.
    run = new_run_dir(spark, "test_corrections")
    sales, totals = f"{run}/sales", f"{run}/totals"
    landed = [(1, 5, 6, d(2024, 1, 31), D("3.00"), t(2024, 2, 1)), (2, 5, 6, d(2024, 2, 2), D("4.00"), t(2024, 2, 3))]
    fixes = [(1, 5, 6, d(2024, 2, 2), D("3.50"), t(2024, 3, 1)), (2, 5, 6, d(2024, 2, 2), D("4.00"), t(2024, 3, 1)),
             (3, 5, 6, d(2024, 2, 9), D("1.00"), t(2024, 3, 1)), (4, 5, 6, d(2024, 2, 9), None, t(2024, 3, 1))]
    corrections.load_sales(spark, spark.createDataFrame(landed, schemas.LANDED_SALES), sales, totals)
    fixes = spark.createDataFrame(fixes, schemas.LANDED_SALES)
    assert corrections.apply_corrections(spark, fixes, sales, totals) == 2
    want = [(d(2024, 2, 2), D("7.50"), 2, True), (d(2024, 2, 9), D("1.00"), 1, True)]
    assert sorted(tuple(r) for r in read_or_empty(spark, totals, corrections.DAY_TOTALS).collect()) == want
    assert corrections.apply_corrections(spark, fixes, sales, totals) == 0
    assert sorted(r.sale_id for r in L.read_target(spark, sales).collect()) == [1, 2, 3]


def test_lines_keep_their_sale_ids(spark):
    # Made-up feeds: line (7, 2) is sent twice, (7, 3) lacks its customer, and (6, 1) arrives late.
    path = f"{new_run_dir(spark, 'test_lines')}/sales"
    landed = [(10, 5, 6, d(2024, 1, 31), D("3.00"), t(2024, 2, 1)), (12, 5, None, d(2024, 1, 31), D("3.00"), t(2024, 2, 1))]
    fix = [(10, 5, 6, d(2024, 2, 2), D("3.50"), t(2024, 1, 1))]
    lines = [(7, i, c, 6, d(2024, 3, 1), D(i), t(2024, 3, 2)) for i, c in ((2, 5), (2, 5), (1, 5), (3, None))]
    later = [(6, 1, 8, 6, d(2024, 3, 1), D("9.00"), t(2024, 3, 9))]

    def load(landed, lines):
        feeds = [spark.createDataFrame(rows, schemas.LANDED_SALES) for rows in (landed, fix)]
        consolidated.merge_sales(spark, *feeds, spark.createDataFrame(lines, schemas.UNNUMBERED_SALES), path)

    def stored():
        return sorted((r.sale_id, r.amount) for r in L.read_target(spark, path).collect())

    want = [(10, D("3.50")), (13, D("1.00")), (14, D("2.00"))]
    for _ in range(2):
        load(landed, lines)
        assert stored() == want
    load(landed, lines + later)
    assert stored() == [*want, (15, D("9.00"))]
    with pytest.raises(ContractViolation):  # the feed has come to an id that a line was given
        load([*landed, (13, 5, 6, d(2024, 3, 3), D("1.00"), t(2024, 3, 4))], lines)
    assert stored() == [*want, (15, D("9.00"))]
    assert [r.line_no for r in spark.read.parquet(L.quarantine_path(consolidated.lines_path(path))).collect()] == [3]


def test_repair_frees_a_blocked_target(spark, monkeypatch):
    # Made-up sales: 2 was loaded with a mistyped year and corrected later, 3 and 4 were missed since, 5 is still wrong.
    path = f"{new_run_dir(spark, 'test_repair')}/sales"
    landed = [(1, 5, 6, d(2024, 1, 31), D("3.00"), t(2024, 2, 1)), (1, 5, 6, d(2024, 1, 31), D("4.00"), t(2024, 2, 9)),
              (2, 5, 6, d(2031, 2, 2), D("4.00"), t(2024, 2, 3)), (2, 5, 6, d(2024, 2, 2), D("4.00"), t(2024, 2, 4)),
              (3, 5, 6, d(2024, 2, 9), D("1.00"), t(2024, 2, 9)), (3, None, 6, d(2024, 2, 9), D("1.00"), t(2024, 2, 10)),
              (4, 5, 6, d(2024, 2, 20), D("1.00"), t(2024, 2, 20)), (5, 5, 6, d(2024, 2, 21), D("1.00"), t(2024, 2, 20))]
    landed = spark.createDataFrame(landed, schemas.LANDED_SALES)
    L.append_overlap(spark, landed.where("landed_at < '2024-02-04'").select(*L.COLUMNS), path)
    append = repairs.append_rows
    monkeypatch.setattr(repairs, "append_rows", lambda df, to, *a: append(df, to, *a) if to != path else 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped before the missed sales are appended
        repairs.repair_blocked_append(spark, landed, path, d(2024, 2, 20))
    monkeypatch.undo()
    assert repairs.repair_blocked_append(spark, landed, path, d(2024, 2, 20)) == 3
    assert repairs.repair_blocked_append(spark, landed, path, d(2024, 2, 20)) == 0
    got = sorted((r.sale_id, r.sale_date, int(r.amount), r.recovered) for r in repairs.repaired_sales(spark, path).collect())
    assert got == [(1, d(2024, 1, 31), 3, False), (2, d(2024, 2, 2), 4, True), (3, d(2024, 2, 9), 1, True), (4, d(2024, 2, 20), 1, True)]
    assert [(r.sale_id, r.sale_date.year) for r in read_or_empty(spark, repairs.future_path(path), schemas.LOADED_SALES).collect()] == [(2, 2031)]


def test_views_show_later_rows(spark):
    run = new_run_dir(spark, "test_views")
    sale = (1, 1, t(2024, 1, 1), "Lamp ", 2, D("1.50"), t(2024, 1, 1))
    spark.createDataFrame([sale], schemas.RAW_SALES).write.parquet(f"{run}/sales")
    spark.createDataFrame([(1, "eva", None, None)], schemas.RAW_CUSTOMERS).write.parquet(f"{run}/customers")
    views.define_views(spark, f"{run}/sales", f"{run}/customers")
    assert spark.sql("SELECT window_revenue FROM top_customers").first()[0] == D("3.00")
    spark.createDataFrame([sale], schemas.RAW_SALES).write.mode("append").parquet(f"{run}/sales")
    assert spark.sql("SELECT window_revenue FROM top_customers").first()[0] == D("6.00")


def sales_of(spark, rows):
    """Made-up sales as (sale_id, month, amount)."""
    rows = [(i, 1, 100, d(2024, m, 3), D(amount)) for i, m, amount in rows]
    return L.with_partition(spark.createDataFrame(rows, schemas.LOADED_SALES))


def test_bucketed_merge_repairs_what_a_stop_left(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'test_bucketed')}/t"
    bucketed.create_bucketed(sales_of(spark, [(1, 1, "1.00"), (2, 2, "1.00"), (3, 3, "1.00")]), "bucketed_sales", path, L.KEY, L.PARTITION, 4)
    updates = sales_of(spark, [(1, 2, "1.00"), (2, 2, "1.00"), (4, 4, "9.00")])
    want = [(1, 2, 1), (2, 2, 1), (3, 3, 1), (4, 4, 9)]

    def stored():
        spark.catalog.refreshTable("bucketed_sales")
        return sorted((r.sale_id, r.sale_date.month, int(r.amount)) for r in spark.table("bucketed_sales").collect())

    sql = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):  # before the month that sale 1 has left is dropped
        bucketed.upsert_bucketed(spark, "bucketed_sales", updates, L.KEY, L.PARTITION)
    monkeypatch.undo()
    assert stored() == [(1, 1, 1), *want]
    assert bucketed.upsert_bucketed(spark, "bucketed_sales", updates, L.KEY, L.PARTITION) == 1
    assert stored() == want
    assert bucketed.upsert_bucketed(spark, "bucketed_sales", updates, L.KEY, L.PARTITION) == 0
    sql("DROP TABLE bucketed_sales")


def test_bucketed_merge_never_shuffles_the_target(spark):
    path = f"{new_run_dir(spark, 'test_bucketed_plan')}/t"
    bucketed.create_bucketed(sales_of(spark, [(1, 1, "1.00"), (2, 2, "1.00")]), "plan_sales", path, L.KEY, L.PARTITION, 8)
    updates, target = sales_of(spark, [(1, 2, "1.00")]), spark.table("plan_sales")
    changed = bucketed.changes(target, updates, L.KEY, L.VALUES, L.PARTITION)
    for df in (changed, bucketed.merged(target, changed, L.KEY, L.PARTITION)):
        lines = df.hint("merge")._jdf.queryExecution().executedPlan().toString().splitlines()
        scan = next(i for i, line in enumerate(lines) if "plan_sales" in line)
        depth, above = lines[scan].index("FileScan"), []
        for line in reversed(lines[:scan]):
            start = len(line) - len(line.lstrip(" :+-"))
            if start < depth:
                depth = start
                above.append(line)
        assert any("Join" in line for line in above)
        assert not any("Exchange" in line for line in above[:next(i for i, line in enumerate(above) if "Join" in line)])
    spark.sql("DROP TABLE plan_sales")
