"""Loads that are stopped while they overwrite a table lose no rows, whichever
load runs next.  All sales here are made up for the tests."""

import datetime as dt
import decimal
from pathlib import Path

import pytest

from tallyspark import schemas
from tallyspark.operators.contracts import ContractViolation
from tallyspark.operators.partitioned import upsert_partitioned
from tallyspark.plans import control, daily, deliveries, revenue_upkeep
from tallyspark.plans import landed as L
from tallyspark.sources import tables
from tallyspark.workspace import new_run_dir

JAN, FEB, MAR = (dt.date(2024, m, 5) for m in (1, 2, 3))
NOW = dt.datetime(2024, 4, 1)


class Stop(Exception):
    pass


def sales(spark, *rows):
    """Sales as (sale_id, sale_date)."""
    schema = spark.createDataFrame([], L.TARGET_SCHEMA).select(*L.COLUMNS).schema
    full = [{"sale_id": i, "customer_id": 1, "product_id": 100, "sale_date": d, "amount": decimal.Decimal("1.00")} for i, d in rows]
    return spark.createDataFrame([tuple(r[c] for c in L.COLUMNS) for r in full], schema)


def ids(spark, path):
    return sorted(r.sale_id for r in L.read_target(spark, path).collect())


def test_merge_that_empties_a_month_keeps_later_rows(spark):
    path = f"{new_run_dir(spark, 'test_emptied')}/t"
    L.upsert_by_id(spark, sales(spark, (1, JAN), (2, FEB)), path)
    L.upsert_by_id(spark, sales(spark, (1, FEB)), path)
    L.append_overlap(spark, sales(spark, (3, MAR)), path)
    L.upsert_by_id(spark, sales(spark, (4, MAR)), path)
    assert ids(spark, path) == [1, 2, 3, 4]
    assert L.stored_watermark(spark, path) == MAR


def test_append_after_a_stopped_merge_keeps_both(spark):
    path = f"{new_run_dir(spark, 'test_stopped_merge')}/t"
    L.upsert_by_id(spark, sales(spark, (1, JAN), (2, FEB)), path)

    def stop(stage):
        raise Stop()

    with pytest.raises(Stop):
        upsert_partitioned(spark, L.with_partition(sales(spark, (1, FEB), (5, FEB))), path, L.TARGET_SCHEMA, [L.KEY], L.PARTITION, stop)
    L.append_overlap(spark, sales(spark, (3, MAR)), path)
    L.upsert_by_id(spark, sales(spark, (4, MAR)), path)
    assert ids(spark, path) == [1, 2, 3, 4, 5]


def test_full_copy_stopped_in_the_overwrite_is_whole_for_the_next_load(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'test_stopped_copy')}/t"
    landed = spark.createDataFrame([(i, 1, 100, d, decimal.Decimal("1.00"), NOW) for i, d in ((1, JAN), (2, FEB))], schemas.LANDED_SALES)
    overwrite = tables._overwrite_from

    def stop(spark, stage, target, *rest):
        if target == path:
            raise Stop()
        overwrite(spark, stage, target, *rest)

    monkeypatch.setattr(tables, "_overwrite_from", stop)
    with pytest.raises(Stop):
        L.copy_full_refresh(spark, landed, path)
    monkeypatch.undo()
    L.append_overlap(spark, sales(spark, (3, MAR)), path)
    assert ids(spark, path) == [1, 2, 3]


def test_reprocess_finishes_a_stopped_load_first(spark):
    run = new_run_dir(spark, "test_stopped_daily")
    path, log = f"{run}/daily", f"{run}/control"
    raw = spark.createDataFrame([(i, 1, dt.datetime(2024, 1, i, 9), "x", 1, decimal.Decimal("1.00"), NOW) for i in (1, 2, 3)], schemas.RAW_SALES)

    def stop(stage):
        raise Stop()

    with pytest.raises(Stop):
        daily.daily_incremental(spark, raw, path, log, NOW, before_overwrite=stop)
    later = raw.union(raw)
    daily.daily_reprocess_range(spark, later, path, dt.date(2024, 1, 2), dt.date(2024, 1, 2), NOW)
    daily.daily_incremental(spark, later.limit(0), path, log, NOW)
    counts = {r.sale_date.day: r.sale_count for r in tables.read_or_empty(spark, path, schemas.DAILY_SALES).collect()}
    assert counts == {1: 1, 2: 2, 3: 1}


def test_retry_moves_the_watermark_when_every_row_was_written(spark):
    run = new_run_dir(spark, "test_watermark_retry")
    path, log = f"{run}/t", f"{run}/control"
    source = sales(spark, (1, JAN), (2, MAR))
    tables.append_rows(L.with_partition(source), path, [L.PARTITION])
    L.append_with_control(spark, source, path, log, "sales", NOW)
    assert control.read_watermark(tables.read_or_empty(spark, log, schemas.LOAD_CONTROL), "sales") == MAR


@pytest.fixture
def stopped_appends(monkeypatch):
    """Appends that stop after half of their files are in place, until the fixture is called."""
    def stop(spark, folder, name, text=""):
        if not name.startswith(tables.APPEND_PREFIX):
            return marker(spark, folder, name, text)
        written = sorted(Path(folder.removesuffix("__appends")).rglob(f"{name}*.parquet"))
        assert written
        for file in written[1::2]:
            file.unlink()
        raise Stop()

    marker = tables._write_marker
    monkeypatch.setattr(tables, "_write_marker", stop)
    return monkeypatch.undo


@pytest.mark.parametrize("load", [L.append_strict, L.append_overlap])
def test_stopped_append_run_again_equals_an_uninterrupted_one(spark, stopped_appends, load):
    path = f"{new_run_dir(spark, 'test_stopped_append')}/t"
    source = sales(spark, (1, JAN), (2, FEB), (3, FEB), (4, MAR))
    with pytest.raises(Stop):
        load(spark, source, path)
    assert ids(spark, path) == []
    stopped_appends()
    assert load(spark, source, path).rows_written == 4
    assert ids(spark, path) == [1, 2, 3, 4]
    L.upsert_by_id(spark, sales(spark, (2, MAR)), path)  # rewrites months that hold files of the stopped append
    L.append_overlap(spark, sales(spark, (5, MAR)), path)
    assert ids(spark, path) == [1, 2, 3, 4, 5]


def test_deliveries_resume_after_a_stop_at_any_write(spark, monkeypatch):
    landed = [(1, 1, 100, JAN, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1, 9, 5)), (1, 1, 100, JAN, decimal.Decimal("2.00"), dt.datetime(2024, 3, 1, 10)),
              (2, 1, 100, FEB, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1, 9, 59)), (3, None, 100, FEB, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1, 11)),
              (4, 1, 100, FEB, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1, 11)), (5, 1, 100, FEB, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1, 12)),
              (5, 1, 100, FEB, decimal.Decimal("3.00"), dt.datetime(2024, 3, 1, 12, 30)), (4, 1, 100, FEB, decimal.Decimal("1.00"), dt.datetime(2024, 3, 2))]
    landed = spark.createDataFrame(landed, schemas.LANDED_SALES)
    want = [(9, 2, False, 2), (10, 1, False, 0), (11, 2, True, 0), (12, 2, True, 0), (0, 1, False, 1)]
    append = tables.append_rows
    for stop_at in (1, 2, 3, 4, None):
        run, writes = new_run_dir(spark, "test_deliveries"), []

        def append_or_stop(*args):
            writes.append(args)
            if len(writes) == stop_at:
                raise Stop()
            return append(*args)

        monkeypatch.setattr(deliveries, "append_rows", append_or_stop)
        for batch in (landed.where("landed_at < '2024-03-01 11:00:00'"), landed, landed):
            try:
                deliveries.load_deliveries(spark, batch, f"{run}/t", f"{run}/log")
            except Stop:
                pass
        deliveries.load_deliveries(spark, landed, f"{run}/t", f"{run}/log")
        report = deliveries.delivery_report(spark, f"{run}/t", f"{run}/log").orderBy("delivery").collect()
        assert [(r.delivery.hour, r.row_count, r.refused, r.rows_appended) for r in report] == want


def test_refused_contract_leaves_the_targets_unchanged(spark):
    run = new_run_dir(spark, "test_contract")
    landed = [(1, 1, 100, JAN, decimal.Decimal("1.00"), NOW), (2, 1, 100, FEB, decimal.Decimal("1.00"), NOW)]
    L.copy_full_refresh(spark, spark.createDataFrame(landed, schemas.LANDED_SALES), f"{run}/t", whole_contract=True)
    broken = spark.createDataFrame([*landed, (3, None, 100, MAR, decimal.Decimal("1.00"), NOW)], schemas.LANDED_SALES)
    with pytest.raises(ContractViolation):
        L.copy_full_refresh(spark, broken, f"{run}/t", whole_contract=True)
    assert ids(spark, f"{run}/t") == [1, 2]
    raw = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), "x", 1, decimal.Decimal("1.00"), NOW)], schemas.RAW_SALES)
    daily.daily_full_refresh(spark, raw, f"{run}/daily", f"{run}/control", NOW, whole_contract=True)
    with pytest.raises(ContractViolation):
        daily.daily_full_refresh(spark, raw.union(raw), f"{run}/daily", f"{run}/control", NOW, whole_contract=True)
    assert tables.read_or_empty(spark, f"{run}/daily", schemas.DAILY_SALES).first().sale_count == 1


def test_revenue_upkeep_repeated_after_a_stop_adds_nothing_twice(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'test_revenue_upkeep')}/t"
    row = (1, 1, dt.datetime(2024, 1, 5), "x", 1, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1))
    late = (2, 1, None, "x", 1, decimal.Decimal("5.00"), dt.datetime(2024, 4, 1))
    other = (3, None, dt.datetime(2024, 1, 5), "x", 1, decimal.Decimal("1.00"), dt.datetime(2024, 3, 1))
    raw = spark.createDataFrame([row, row, late, other], schemas.RAW_SALES)
    revenue_upkeep.add_landed_sales(spark, raw, path, NOW)
    overwrite = tables._overwrite_from

    def stop(*args):
        raise Stop()

    monkeypatch.setattr(tables, "_overwrite_from", stop)
    second = dt.datetime(2024, 5, 1)
    with pytest.raises(Stop):
        revenue_upkeep.add_landed_sales(spark, raw, path, second)
    monkeypatch.setattr(tables, "_overwrite_from", overwrite)
    assert revenue_upkeep.add_landed_sales(spark, raw, path, second) == 0
    got = {(r.customer_id, r.month, int(r.cumulative_revenue), r.updated_at) for r in tables.read_or_empty(spark, path, revenue_upkeep.TABLE).collect()}
    assert got == {(1, None, 5, second), (1, dt.date(2024, 1, 1), 7, second), (None, dt.date(2024, 1, 1), 1, NOW)}
