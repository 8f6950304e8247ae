"""Operators checked on small made-up rows against brute-force answers."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.money import ratio_to_cents
from tallyspark.operators.dedup import latest_per_key
from tallyspark.operators.ranking import dense_rank_global, row_number_global

D = decimal.Decimal


def test_latest_per_key_detects_conflicts(spark):
    t = dt.datetime
    rows = [
        (1, t(2024, 1, 1), 5, "a"), (1, t(2024, 1, 2), 6, "b"),          # newer wins
        (2, t(2024, 1, 1), 5, "a"), (2, t(2024, 1, 1), 5, "a"),          # exact copy
        (3, t(2024, 1, 3), 5, "a"), (3, t(2024, 1, 3), None, "a"),       # conflict via NULL
        (4, t(2024, 1, 3), 7, "a"), (4, t(2024, 1, 3), 8, "a"),          # conflict
        (5, t(2024, 1, 1), None, None),                                  # all NULL values
    ]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v int, s string")
    numeric = latest_per_key(df, "k", "t", ["v"])
    assert sorted(r.k for r in numeric.conflicts.collect()) == [3, 4]
    got = {r.k: r.v for r in numeric.rows.collect()}
    assert got[1] == 6 and got[2] == 5 and got[5] is None
    mixed = latest_per_key(df, "k", "t", ["v", "s"])
    assert sorted(r.k for r in mixed.conflicts.collect()) == [3, 4]


def test_row_number_global_is_dense_and_ordered(spark):
    random.seed(3)
    keys = random.sample(range(100000), 5000)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, g int")
    out = row_number_global(df, [F.col("g"), F.col("k")], out="n", start=101).collect()
    ordered = sorted(keys, key=lambda k: (k % 7, k))
    assert sorted((r.n, r.k) for r in out) == [(i + 101, k) for i, k in enumerate(ordered)]


def test_dense_rank_global_matches_sorting(spark):
    random.seed(5)
    values = [D(random.randint(-50, 50)) / 4 for _ in range(3000)] + [None, None]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v decimal(10,2)")
    got = {r.id: r.rank for r in dense_rank_global(df, "v").collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    rank = {v: i + 1 for i, v in enumerate(distinct)}
    assert got == {i: (rank[v] if v is not None else None) for i, v in enumerate(values)}


@pytest.mark.parametrize("total,n,want", [
    ("100.00", 20001, "0.00"), ("2.01", 2, "1.01"), ("-2.01", 2, "-1.01"),
    ("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"), ("10.00", 3, "3.33"), ("0.00", 5, "0.00"),
    ("9999999999999999999999999999.99", 7, "1428571428571428571428571428.57"), ("-7.77", 1, "-7.77"), ("1.00", 200000000001, "0.00"),
])
def test_ratio_to_cents_rounds_half_away_from_zero(spark, total, n, want):
    df = spark.createDataFrame([(D(total), n)], "s decimal(38,2), n long")
    got = df.select(ratio_to_cents("s", "n", precision=38).alias("r")).first().r
    assert got == D(want)


def test_ratio_to_cents_zero_count_is_null(spark):
    df = spark.createDataFrame([(D("5.00"), 0)], "s decimal(38,2), n long")
    assert df.select(ratio_to_cents("s", "n").alias("r")).first().r is None


def test_ordered_string_agg_rebuilds_split_names(spark):
    from tallyspark.operators.relational import lateral_split, ordered_string_agg

    # Made-up names with doubled and outer spaces.
    df = spark.createDataFrame([(1, "b  a c"), (2, ""), (3, " x ")], "id long, s string")
    tokens = lateral_split(df.select("id", F.trim("s").alias("s")), F.col("s"), " ")
    back = tokens.groupBy("id").agg(ordered_string_agg("token", "ordinal", " ").alias("s"))
    assert {r.id: r.s for r in back.collect()} == {1: "b  a c", 2: "", 3: "x"}


def test_stamp_audit_sets_and_defaults(spark):
    from tallyspark.operators.merge import stamp_audit

    now = dt.datetime(2025, 1, 1, 12)
    df = spark.createDataFrame([(1, None), (2, dt.datetime(2020, 1, 1))], "k long, at timestamp_ntz")
    assert {r.k: r.at for r in stamp_audit(df, "at", now).collect()} == {1: now, 2: now}
    assert stamp_audit(df.drop("at"), "at", now).first().at == now


def test_merges_refuse_repeated_source_keys(spark):
    from tallyspark.operators.contracts import ContractViolation
    from tallyspark.operators.merge import require_unique

    df = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    with pytest.raises(ContractViolation):
        require_unique(df, ["k"])
    require_unique(df.distinct(), ["k"])


@pytest.mark.parametrize("seed", [11, 12])
def test_ratio_to_cents_against_python_decimals(spark, seed):
    rnd = random.Random(seed)
    rows = [(D(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(1, 10**6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "s decimal(38,2), n long")
    got = [r.r for r in df.select(ratio_to_cents("s", "n", precision=38).alias("r")).collect()]
    want = [(abs(s) / n).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP) * (1 if s >= 0 else -1)
            for s, n in rows]
    assert got == want


def _brute_latest(rows):
    """Per key: the greatest time's value tuple, or a conflict when the rows at
    that time disagree."""
    out = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        top = max(r[1] for r in mine)
        versions = {r[2:] for r in mine if r[1] == top}
        out[k] = ("conflict" if len(versions) > 1 else next(iter(versions)), top)
    return out


def test_latest_per_key_against_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.integers(1, 4), st.integers(0, 2), st.one_of(st.none(), st.integers(-2, 2)),
                    st.one_of(st.none(), st.sampled_from([D("0.00"), D("1.50"), D("-1.50")])),
                    st.one_of(st.none(), st.sampled_from([dt.date(2024, 1, 1), dt.date(2023, 12, 31)])))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(row, min_size=1, max_size=25))
    def check(rows):
        t0 = dt.datetime(2024, 1, 1)
        data = [(k, t0 + dt.timedelta(hours=h), a, b, c) for k, h, a, b, c in rows]
        df = spark.createDataFrame(data, "k int, t timestamp_ntz, a int, b decimal(12,2), c date")
        got = latest_per_key(df, "k", "t", ["a", "b", "c"], with_conflict_flag=True)
        rows_out = {r.k: r for r in got.rows.collect()}
        want = _brute_latest(data)
        assert set(rows_out) == set(want)
        for k, (version, top) in want.items():
            r = rows_out[k]
            assert r.t == top
            assert r._conflict == (version == "conflict")
            if version != "conflict":
                assert (r.a, r.b, r.c) == version
        assert {r.k for r in got.conflicts.collect()} == {k for k, v in want.items() if v[0] == "conflict"}

    check()
