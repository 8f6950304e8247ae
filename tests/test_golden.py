"""Golden cases on small made-up rows with a fixed clock."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.contracts import ContractViolation
from tallyspark.plans import control, daily, models, reports
from tallyspark.plans import landed as L
from tallyspark.sources.tables import read_or_empty
from tallyspark.workspace import new_run_dir

D = decimal.Decimal
d, t = dt.date, dt.datetime


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def sales(spark, rows):
    full = [r + (r[2] or t(2024, 1, 1),) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_SALES)


@pytest.fixture
def seed(spark):
    # Made-up rows: an accented name, an inner double space, and an average of half a cent.
    c = customers(spark, [(7, "LÍA", t(2023, 5, 2, 23, 59), " Store"), (8, "omar  k.", None, "PHONE")])
    s = sales(spark, [(51, 7, t(2024, 3, 4), "lamp", 3, D("12.50")),
                      (52, 7, t(2024, 3, 18, 23, 59, 59), "desk", 1, D("140.25")),
                      (53, 8, t(2024, 3, 22, 12), "chair", 2, D("45.10"))])
    return c, s


def test_seed_models(spark, seed):
    c, s = seed
    staged_c = {r.customer_id: (r.name, r.signup_date, r.channel)
                for r in models.stage_customers(c).collect()}
    assert staged_c == {7: ("Lía", d(2023, 5, 2), "store"), 8: ("Omar  K.", None, "phone")}
    staged = models.stage_sales(s)
    assert sorted(r.amount for r in staged.collect()) == [D("37.50"), D("90.20"), D("140.25")]
    m4 = sorted(tuple(r) for r in models.monthly_revenue_metrics(staged).collect())
    assert m4 == [(7, d(2024, 3, 1), D("177.75"), 2, D("88.88"), D("177.75")),
                  (8, d(2024, 3, 1), D("90.20"), 1, D("90.20"), D("90.20"))]
    top = [tuple(r) for r in models.top_customers(staged, models.stage_customers(c)).collect()]
    assert top == [(7, "Lía", D("177.75"), 1), (8, "Omar  K.", D("90.20"), 2)]
    for as_of, n in [(d(2024, 3, 22), 3), (d(2024, 6, 20), 1), (d(2024, 6, 21), 0)]:
        assert reports.recent_sales_count(staged, as_of).first().recent_sales == n


def test_edge_rows(spark):
    # Made-up edge rows: odd spacing, NULLs, negative and zero quantities,
    # a NULL sale time and an unknown customer that sets the anchor.
    c = customers(spark, [(1, "  mARY  ann ", None, " WEB "), (2, None, None, None),
                          (3, "jean-luc o'neil", None, "Store")])
    got = {r.customer_id: (r.name, r.channel) for r in models.stage_customers(c).collect()}
    assert got == {1: ("Mary  Ann", "web"), 2: ("", None), 3: ("Jean-luc O'neil", "store")}
    s = sales(spark, [
        (1, 1, t(2024, 3, 31, 23, 59, 59), "x", 1, D("10.00")),
        (2, 1, t(2024, 4, 1), "x", 1, D("2.01")),
        (3, 1, t(2024, 4, 2, 12), "x", 0, D("9.00")),
        (4, 2, t(2024, 6, 1, 12), "x", 1, D("2.01")),
        (5, 2, t(2024, 6, 2, 12), "x", 2, None),
        (6, 3, t(2024, 6, 3, 12), "x", -1, D("2.01")),
        (7, 3, t(2024, 6, 4, 12), "x", None, D("5.00")),
        (8, 99, t(2024, 6, 30, 12), "x", 1, D("500.00")),
        (9, 1, None, "x", 1, D("1.00")),
    ])
    staged = models.stage_sales(s)
    m4 = sorted(models.monthly_revenue_metrics(staged).collect(),
                key=lambda r: (r.customer_id, r.month or d(1, 1, 1)))
    assert [tuple(r) for r in m4] == [
        (1, None, D("1.00"), 1, D("1.00"), D("1.00")),
        (1, d(2024, 3, 1), D("10.00"), 1, D("10.00"), D("11.00")),
        (1, d(2024, 4, 1), D("2.01"), 2, D("1.01"), D("13.01")),
        (2, d(2024, 6, 1), D("2.01"), 2, D("1.01"), D("2.01")),
        (3, d(2024, 6, 1), D("-2.01"), 2, D("-1.01"), D("-2.01")),
        (99, d(2024, 6, 1), D("500.00"), 1, D("500.00"), D("500.00")),
    ]
    sc = models.stage_customers(c)
    top = [(r.customer_id, r.window_revenue, r.rank) for r in models.top_customers(staged, sc).collect()]
    assert top == [(1, D("2.01"), 1), (2, D("2.01"), 1), (3, D("-2.01"), 2)]
    top1 = [r.customer_id for r in models.top_customers(staged, sc, n=1).collect()]
    assert top1 == [1]


def test_daily_rollup_steps(spark, seed):
    _, s = seed
    run = new_run_dir(spark, "golden_daily")
    dp, cp = f"{run}/daily_sales", f"{run}/load_control"
    now = t(2024, 4, 1, 12)

    def state():
        rows = sorted((r.sale_date, r.total_amount, r.sale_count, r.last_loaded_at)
                      for r in read_or_empty(spark, dp, schemas.DAILY_SALES).collect())
        ctl = read_or_empty(spark, cp, schemas.LOAD_CONTROL)
        return rows, control.read_watermark(ctl, "daily_sales")

    daily.daily_full_refresh(spark, s, dp, cp, now)
    rows, w = state()
    assert [r[:3] for r in rows] == [(d(2024, 3, 4), D("37.50"), 1), (d(2024, 3, 18), D("140.25"), 1),
                                     (d(2024, 3, 22), D("90.20"), 1)]
    assert w == d(2024, 3, 22)

    s2 = s.unionByName(sales(spark, [(54, 7, now, "lamp", 1, D("19.90"))]))
    later = t(2024, 4, 1, 13)
    daily.daily_incremental(spark, s2, dp, cp, later)
    rows, w = state()
    assert (d(2024, 4, 1), D("19.90"), 1, later) in rows
    assert (d(2024, 3, 22), D("90.20"), 1, later) in rows
    assert (d(2024, 3, 18), D("140.25"), 1, now) in rows
    assert w == d(2024, 4, 1)
    assert reports.day_loaded(read_or_empty(spark, dp, schemas.DAILY_SALES), d(2024, 4, 1)).first()[0] == 1

    # A rerun with no new rows changes only the load times of the overlap.
    before = rows
    daily.daily_incremental(spark, s2, dp, cp, t(2024, 4, 1, 14))
    rows, _ = state()
    assert [r[:3] for r in rows] == [r[:3] for r in before]

    s3 = s2.unionByName(sales(spark, [(55, 8, t(2024, 3, 31, 9), "x", 1, D("6.00")),
                                      (56, 8, t(2024, 3, 30, 9), "x", 1, D("7.00"))]))
    daily.daily_incremental(spark, s3, dp, cp, t(2024, 4, 2))
    rows, w = state()
    days = {r[0]: r[1:3] for r in rows}
    assert days[d(2024, 3, 31)] == (D("6.00"), 1) and d(2024, 3, 30) not in days
    assert w == d(2024, 4, 1)

    daily.daily_full_refresh(spark, s3, dp, cp, t(2024, 4, 3))
    rows, w = state()
    assert {r[0]: r[1:3] for r in rows}[d(2024, 3, 30)] == (D("7.00"), 1)


def test_full_refresh_with_undated_row_changes_nothing(spark, seed):
    _, s = seed
    run = new_run_dir(spark, "golden_all_or_nothing")
    dp, cp = f"{run}/daily_sales", f"{run}/load_control"
    daily.daily_full_refresh(spark, s, dp, cp, t(2024, 3, 1))
    before = sorted(tuple(r) for r in read_or_empty(spark, dp, schemas.DAILY_SALES).collect())
    ctl_before = sorted(tuple(r) for r in read_or_empty(spark, cp, schemas.LOAD_CONTROL).collect())
    bad = s.unionByName(sales(spark, [(9, 1, None, "x", 1, D("1.00"))]))
    with pytest.raises(ContractViolation):
        daily.daily_full_refresh(spark, bad, dp, cp, t(2024, 3, 2))
    assert sorted(tuple(r) for r in read_or_empty(spark, dp, schemas.DAILY_SALES).collect()) == before
    assert sorted(tuple(r) for r in read_or_empty(spark, cp, schemas.LOAD_CONTROL).collect()) == ctl_before
    with pytest.raises(ValueError):
        daily.load_daily(spark, s, dp, cp, "fulll", t(2024, 3, 2))
    assert daily.load_daily(spark, s, dp, cp, "FuLl", t(2024, 3, 2)) == ("full", 3)


def landed_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.LOADED_SALES)


def test_append_loads_day_by_day(spark):
    # Made-up arrivals with a refund, a free item and days without sales, then two more rows on the last day.
    days = {
        d(2024, 11, 29): [(31, 5, 210, "18.40"), (32, 6, 211, "7.05")],
        d(2024, 12, 1): [(33, 5, 212, "99.99"), (34, 5, 210, "-18.40"), (35, 8, 213, "0.00"), (36, 6, 211, "3.15")],
        d(2024, 12, 6): [(37, 4, 214, "250.00")],
    }
    late = [(38, 5, 210, "12.00"), (39, 9, 215, "61.30")]
    run = new_run_dir(spark, "golden_append")
    strict, overlap = f"{run}/strict", f"{run}/overlap"

    def as_rows(day, rows):
        return [(i, c, p, day, D(a)) for i, c, p, a in rows]

    source = []
    empty = landed_rows(spark, [])
    assert L.append_strict(spark, empty, strict).rows_written == 0
    assert L.append_overlap(spark, empty, overlap).rows_written == 0
    marks = []
    for day, rows in days.items():
        source += as_rows(day, rows)
        src = landed_rows(spark, source)
        r8 = L.append_strict(spark, src, strict)
        r9 = L.append_overlap(spark, src, overlap)
        marks.append(r8.watermark)
        assert (r8.rows_written, r9.rows_written) == (len(rows), len(rows))
    assert marks == [d(1900, 1, 1), d(2024, 11, 29), d(2024, 12, 1)]
    src = landed_rows(spark, source)
    assert L.append_strict(spark, src, strict).rows_written == 0
    assert L.append_overlap(spark, src, overlap).rows_written == 0
    target = L.read_target(spark, strict)
    per_day = {r.sale_date: r["count"] for r in target.groupBy("sale_date").count().collect()}
    assert per_day == {day: len(rows) for day, rows in days.items()}
    assert target.agg(F.sum("amount")).first()[0] == D("360.19")
    source += as_rows(d(2024, 12, 6), late)
    src = landed_rows(spark, source)
    assert L.append_strict(spark, src, strict).rows_written == 0
    assert L.append_overlap(spark, src, overlap).rows_written == 2


def test_strict_append_refuses_loaded_ids(spark):
    run = new_run_dir(spark, "golden_strict_clash")
    path = f"{run}/t"
    L.append_strict(spark, landed_rows(spark, [(1, 1, 1, d(2024, 1, 1), D("1.00"))]), path)
    clash = landed_rows(spark, [(1, 1, 1, d(2024, 1, 5), D("1.00")),
                                (2, 1, 1, d(2024, 1, 5), D("2.00"))])
    with pytest.raises(ContractViolation):
        L.append_strict(spark, clash, path)
    assert L.read_target(spark, path).count() == 1


def test_upsert_moves_a_row_between_months(spark):
    run = new_run_dir(spark, "golden_upsert")
    path = f"{run}/t"
    L.append_overlap(spark, landed_rows(spark, [(1, 1, 1, d(2024, 1, 31), D("1.00")),
                                                (2, 1, 1, d(2024, 2, 1), D("2.00"))]), path)
    L.upsert_by_id(spark, landed_rows(spark, [(1, 1, 1, d(2024, 3, 1), D("5.00"))]), path)
    got = sorted(tuple(r) for r in L.read_target(spark, path).collect())
    assert got == [(1, 1, 1, d(2024, 3, 1), D("5.00")), (2, 1, 1, d(2024, 2, 1), D("2.00"))]
    assert L.upsert_by_id(spark, landed_rows(spark, [(1, 1, 1, d(2024, 3, 1), D("5.00"))]),
                          path).rows_written == 0


def test_incremental_equals_full_refresh_without_late_rows(spark, medium_dir):
    from tallyspark.jobs import inputs

    raw = inputs.raw_sales(spark, medium_dir).where(F.col("sold_at").isNotNull())
    cut = t(2024, 6, 1)
    run = new_run_dir(spark, "golden_incremental_vs_full")
    inc_d, inc_c = f"{run}/inc_daily", f"{run}/inc_control"
    full_d, full_c = f"{run}/full_daily", f"{run}/full_control"
    daily.daily_full_refresh(spark, raw.where(F.col("sold_at") < F.lit(cut)), inc_d, inc_c,
                             t(2025, 1, 1))
    daily.daily_incremental(spark, raw, inc_d, inc_c, t(2025, 1, 2))
    daily.daily_full_refresh(spark, raw, full_d, full_c, t(2025, 1, 2))

    def totals(path):
        return sorted((r.sale_date, r.total_amount, r.sale_count)
                      for r in read_or_empty(spark, path, schemas.DAILY_SALES).collect())

    assert totals(inc_d) == totals(full_d)
    ctl = [read_or_empty(spark, p, schemas.LOAD_CONTROL) for p in (inc_c, full_c)]
    assert control.read_watermark(ctl[0], "daily_sales") == control.read_watermark(ctl[1], "daily_sales")


def test_insert_only_merge_is_idempotent(spark):
    from tallyspark.operators.merge import insert_missing

    # Made-up customers: id 2 arrives again with different values.
    current = customers(spark, [(1, "Ana", None, "web"), (2, "Juan", None, "store")])
    arrivals = customers(spark, [(2, "JUAN P.", t(2024, 1, 1), "web"), (3, "Eva", None, None)])
    once = insert_missing(current, arrivals, ["customer_id"])
    twice = insert_missing(once, arrivals, ["customer_id"])
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, "Ana", None, "web"), (2, "Juan", None, "store"), (3, "Eva", None, None)]
    assert sorted(tuple(r) for r in twice.collect()) == got
