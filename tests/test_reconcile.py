"""Merges by one join, shared clean sources and reconciliation by checksums, on rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.jobs import loads
from tallyspark.operators.partitioned import changes, upsert_partitioned
from tallyspark.plans import landed as L
from tallyspark.plans import reconcile
from tallyspark.workspace import new_run_dir


def sales(spark, rows):
    return L.with_partition(spark.createDataFrame(rows, schemas.LOADED_SALES))


def some_sales(rng, ids, months=12):
    return {i: (i, rng.randint(1, 9), rng.randint(1, 9), dt.date(2024, rng.randint(1, months), rng.randint(1, 28)), Decimal(rng.randint(0, 999)) / 100)
            for i in ids}


def test_differences_equal_brute_force(spark):
    rng = random.Random(1)
    source = some_sales(rng, range(2000))
    target = {**source, **some_sales(rng, range(40, 60)), **some_sales(rng, range(2000, 2010))}
    for i in range(5):
        del target[i]
    target[100] = (*source[100][:2], None, *source[100][3:])
    want = set()
    for i in source.keys() | target.keys():
        s, t = source.get(i), target.get(i)
        if s != t:
            status = "missing" if t is None else "extra" if s is None else "changed"
            want.add((i, status, s and s[3], t and t[3], s and s[4], t and t[4]))
    got = reconcile.differences(sales(spark, list(target.values())), sales(spark, list(source.values()))).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_equal_months_are_not_compared_by_row(spark):
    rows = some_sales(random.Random(2), range(500))
    run = new_run_dir(spark, "test_reconcile")
    other = {**rows, 7: (*rows[7][:4], Decimal("-1.00"))}
    for name, own in (("source", rows), ("target", other)):
        sales(spark, list(own.values())).write.partitionBy(L.PARTITION).parquet(f"{run}/{name}")
    source, target = (spark.read.schema(L.TARGET_SCHEMA).parquet(f"{run}/{name}") for name in ("source", "target"))
    month = rows[7][3].replace(day=1)
    assert [r[0] for r in reconcile.differing_parts(target, source).collect()] == [month]
    found = reconcile.differences(target, source)
    assert [r.sale_id for r in found.collect()] == [7]
    files = found.select(F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert files.count("PartitionFilters: [") == 2 and files.count(str(month)) >= 2
    assert reconcile.differences(source, source).count() == 0


def test_merge_joins_a_small_batch_without_moving_the_target(spark):
    run = new_run_dir(spark, "test_changes_plan")
    rows = some_sales(random.Random(3), range(5000))
    sales(spark, list(rows.values())).write.partitionBy(L.PARTITION).parquet(f"{run}/t")
    target = spark.read.schema(L.TARGET_SCHEMA).parquet(f"{run}/t")
    batch = [rows[1], (*rows[2][:3], dt.date(2025, 1, 1), rows[2][4]), (9999, 1, 1, dt.date(2024, 1, 1), Decimal("1.00"))]
    found = changes(target, sales(spark, batch), [L.KEY], L.PARTITION)
    assert {r.sale_id: [h[0] for h in r._held] for r in found.collect()} == {2: [rows[2][3].replace(day=1)], 9999: []}
    plan = found._jdf.queryExecution().executedPlan().toString()
    final = plan[:plan.index("Initial Plan")]
    assert final.count("Join") == 1 and "BroadcastHashJoin" in final


def test_merge_with_null_keys_and_partitions(spark):
    path = f"{new_run_dir(spark, 'test_null_keys')}/t"
    price = Decimal("1.00")

    def merge(*rows):
        return upsert_partitioned(spark, sales(spark, list(rows)), path, L.TARGET_SCHEMA, [L.KEY], L.PARTITION)

    assert merge((None, 1, 1, None, price), (1, 1, 1, dt.date(2024, 1, 1), price)) == 2
    assert merge((None, 1, 1, None, price)) == 0
    assert merge((None, 2, 1, dt.date(2024, 1, 5), price)) == 1
    assert {tuple(r) for r in L.read_target(spark, path).collect()} == {
        (None, 2, 1, dt.date(2024, 1, 5), price), (1, 1, 1, dt.date(2024, 1, 1), price)}


def test_comparison_cleans_the_feed_once_for_each_time(spark, small_dir, monkeypatch):
    times = []
    monkeypatch.setattr(L, "clean_source", lambda feed, as_of=None, clean=L.clean_source: times.append(as_of) or clean(feed, as_of))
    loads.late_data_strategy_comparison(spark, small_dir).collect()
    assert len(times) == 2 and set(times) == {loads.CUTOFF, None}
