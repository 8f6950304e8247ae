"""Load jobs: each runs its loads in a fresh folder under the shared work
root, starting from copies of the given rollup and control tables, and
returns the resulting table read back from storage.

The replay dates below fix the scenario every job reproduces: a first load of
the feed as it stood at the cutoff, then a load of everything, on a fixed
clock so that load times are reproducible.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.dates import EPOCH_WATERMARK
from tallyspark.jobs import inputs
from tallyspark.operators.contracts import ContractViolation
from tallyspark.operators.merge import insert_missing, require_unique
from tallyspark.operators.ranking import row_number_global
from tallyspark.plans import control, daily
from tallyspark.plans import landed as L
from tallyspark.plans import reconcile, replay
from tallyspark.sources.tables import (
    ensure_table,
    publish,
    read_or_empty,
    replace_rows,
    snapshot_scope,
)
from tallyspark.workspace import new_run_dir

NOW = dt.datetime(2025, 2, 15)
CUTOFF = dt.datetime(2024, 7, 1)
CONTROL_SEED_END = dt.datetime(2024, 12, 11)
LOADED_PIPELINE = "loaded_sales"
DAILY_PIPELINE = "daily_sales"
REPROCESS_FIRST = dt.date(2024, 6, 1)
REPROCESS_LAST = dt.date(2024, 6, 30)
WATERMARK_UPDATES = (("daily_sales", dt.date(2025, 1, 31)), ("new_load", dt.date(2025, 1, 31)))
LOAD_MODE = "INCREMENTAL"


def releases_snapshots(job):
    """Run ``job`` inside a snapshot scope: the intermediate snapshots its
    loads write are deleted once the loads are done.  Only for jobs whose
    result reads published tables, never a snapshot."""

    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        with snapshot_scope(spark):
            return job(spark, data_dir)

    return run


def copy_table(spark: SparkSession, data_dir: str, name: str, dst: str) -> str:
    """Copy an input table into a job's folder as its starting state."""
    replace_rows(inputs.read_input(spark, data_dir, name), dst)
    return dst


# ---------------------------------------------------------------- landed feed


def _full_copy(spark: SparkSession, data_dir: str, job: str) -> str:
    path = f"{new_run_dir(spark, job)}/loaded_sales"
    L.copy_full_refresh(spark, inputs.landed_sales(spark, data_dir), path)
    return path


@releases_snapshots
def copy_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the loaded-sales target with every valid sale of the feed."""
    return L.read_target(spark, _full_copy(spark, data_dir, "copy_full_refresh"))


@releases_snapshots
def landed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids a full copy of the feed sets aside: their latest delivery lacks
    a customer, product, date or amount."""
    path = _full_copy(spark, data_dir, "landed_quarantine")
    return read_or_empty(spark, L.quarantine_path(path), L.QUARANTINE_SCHEMA)


@releases_snapshots
def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log of the strict and overlap append scenarios: one row per
    run with the watermark it read, the rows it wrote and any refusal."""
    run_dir = new_run_dir(spark, "append_run_log")
    strict, overlap = f"{run_dir}/strict/loaded_sales", f"{run_dir}/overlap/loaded_sales"
    clean = clean_sources(spark, data_dir)
    strict_runs(spark, clean, strict)
    overlap_runs(spark, clean, overlap)
    logs = [read_or_empty(spark, run_log_path(p), L.RUN_LOG_SCHEMA) for p in (strict, overlap)]
    return logs[0].unionByName(logs[1]).select("pipeline", "run", "watermark", "rows_written",
                                                "refused")


@releases_snapshots
def target_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale date of the fully loaded target (1900-01-01 if empty)."""
    t = L.read_target(spark, _full_copy(spark, data_dir, "target_watermark"))
    return t.agg(F.coalesce(F.max("sale_date"), F.lit(EPOCH_WATERMARK)).alias("watermark"))


@releases_snapshots
def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target row counts and the target's date range after a full copy."""
    t = L.read_target(spark, _full_copy(spark, data_dir, "load_summary"))
    source_rows = inputs.landed_sales(spark, data_dir).select(F.count(F.lit(1))).scalar()
    return t.agg(source_rows.alias("source_rows"), F.count(F.lit(1)).alias("target_rows"),
                 F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"))


@releases_snapshots
def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sale date of the fully loaded target, newest first."""
    t = L.read_target(spark, _full_copy(spark, data_dir, "rows_per_day"))
    return (t.groupBy("sale_date").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("sale_date").desc()))


Sources = Callable[[dt.datetime | None], L.CleanSource]


def clean_sources(spark: SparkSession, data_dir: str) -> Sources:
    """The clean source at a time, built once for all loads that ask for it."""
    @functools.cache
    def at(as_of: dt.datetime | None) -> L.CleanSource:
        src = L.clean_source(inputs.landed_sales(spark, data_dir), as_of)
        L.check_source(src)
        return src
    return at


def _try(load, *args) -> L.LoadResult:
    try:
        return load(*args)
    except ContractViolation as e:
        return L.LoadResult(None, 0, failed=str(e))


def strict_runs(spark: SparkSession, clean: Sources, path: str, runs: int = 2) -> list[L.LoadResult]:
    """The strict append scenario: a run on the feed as of the cutoff, then
    runs on the whole feed.  A failing run leaves the target unchanged.  Each
    run is recorded in the load log next to the target."""
    results = []
    for i in range(runs):
        res = _try(L.append_strict, spark, clean(CUTOFF if i == 0 else None).rows, path)
        L.record_run(spark, run_log_path(path), "strict_append", i + 1, res, NOW)
        results.append(res)
    return results


def run_log_path(path: str) -> str:
    return path.rstrip("/") + "__runs"


@releases_snapshots
def append_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict append: two runs around the cutoff; late rows at or before the
    first run's watermark are missed."""
    path = f"{new_run_dir(spark, 'append_incremental')}/loaded_sales"
    strict_runs(spark, clean_sources(spark, data_dir), path)
    return L.read_target(spark, path)


@releases_snapshots
def rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a third strict run inserts when nothing new has landed."""
    path = f"{new_run_dir(spark, 'rerun_check')}/loaded_sales"
    third = strict_runs(spark, clean_sources(spark, data_dir), path, runs=3)[-1]
    return spark.createDataFrame([(third.rows_written,)], "rows_inserted bigint")


def overlap_runs(spark: SparkSession, clean: Sources, path: str) -> None:
    for i, as_of in enumerate([CUTOFF, None]):
        res = L.append_overlap(spark, clean(as_of).rows, path)
        L.record_run(spark, run_log_path(path), "overlap_append", i + 1, res, NOW)


@releases_snapshots
def append_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap append: two runs around the cutoff; same-day late rows are caught."""
    path = f"{new_run_dir(spark, 'append_overlap')}/loaded_sales"
    overlap_runs(spark, clean_sources(spark, data_dir), path)
    return L.read_target(spark, path)


def upsert_runs(spark: SparkSession, clean: Sources, path: str) -> None:
    L.publish_clean(spark, clean(CUTOFF), path)
    L.upsert_by_id(spark, clean(None).rows, path, source_is_unique=True)


@releases_snapshots
def upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target loaded as of the cutoff, then merged by id with the whole feed."""
    path = f"{new_run_dir(spark, 'upsert_by_id')}/loaded_sales"
    upsert_runs(spark, clean_sources(spark, data_dir), path)
    return L.read_target(spark, path)


def seed_controlled_target(spark: SparkSession, data_dir: str, run_dir: str) -> tuple[str, str]:
    """Starting state of the controlled append: a copy of the control table and
    a target holding what earlier runs loaded -- the feed as of the day after
    the stored watermark, up to that watermark."""
    control_path = copy_table(spark, data_dir, "load_control", f"{run_dir}/load_control")
    w = control.read_watermark(read_or_empty(spark, control_path, schemas.LOAD_CONTROL),
                               LOADED_PIPELINE)
    path = f"{run_dir}/loaded_sales"
    seed = clean_sources(spark, data_dir)(CONTROL_SEED_END).rows.where(F.col("sale_date") <= F.lit(w))
    publish(L.with_partition(seed), path, L.TARGET_SCHEMA, [L.PARTITION])
    return path, control_path


@releases_snapshots
def append_with_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append load with its watermark in the control table."""
    run_dir = new_run_dir(spark, "append_with_control")
    path, control_path = seed_controlled_target(spark, data_dir, run_dir)
    L.append_with_control(spark, clean_sources(spark, data_dir)(None).rows, path, control_path,
                          LOADED_PIPELINE, NOW)
    return L.read_target(spark, path)


@releases_snapshots
def backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed day by day through the overlap append."""
    run_dir = new_run_dir(spark, "backfill_by_day")
    replay.backfill_by_day(spark, inputs.landed_sales(spark, data_dir),
                           f"{run_dir}/loaded_sales", f"{run_dir}/load_report")
    return L.read_target(spark, f"{run_dir}/loaded_sales")


@releases_snapshots
def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-run log of the day-by-day replay."""
    run_dir = new_run_dir(spark, "load_report")
    return replay.backfill_by_day(spark, inputs.landed_sales(spark, data_dir),
                                  f"{run_dir}/loaded_sales", f"{run_dir}/load_report")


@releases_snapshots
def late_data_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each strategy reflects after a load as of the cutoff and a load of
    everything."""
    run_dir = new_run_dir(spark, "late_data_strategy_comparison")
    clean = clean_sources(spark, data_dir)
    counts = []
    strict = f"{run_dir}/strict/loaded_sales"
    strict_runs(spark, clean, strict)
    counts.append(("strict_append", L.read_target(spark, strict)))
    overlap = f"{run_dir}/overlap/loaded_sales"
    overlap_runs(spark, clean, overlap)
    counts.append(("overlap_append", L.read_target(spark, overlap)))
    merged = f"{run_dir}/upsert/loaded_sales"
    upsert_runs(spark, clean, merged)
    counts.append(("upsert_by_id", L.read_target(spark, merged)))
    full = f"{run_dir}/full/loaded_sales"
    L.publish_clean(spark, clean(None), full)
    counts.append(("full_refresh", L.read_target(spark, full)))
    frames = [t.agg(F.count(F.lit(1)).alias("rows_reflected"))
              .select(F.lit(name).alias("strategy"), "rows_reflected") for name, t in counts]
    frames.append(daily_overlap_rows(spark, clean))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_overlap_rows(spark: SparkSession, clean: Sources) -> DataFrame:
    """Rows reflected by a per-day rollup of the feed (rows per sale date):
    built fully as of the cutoff, then every day from its latest date minus
    one recomputed from the whole feed and upserted."""
    first = clean(CUTOFF).rows.groupBy("sale_date").agg(F.count(F.lit(1)).alias("n"))
    w = first.agg(F.max("sale_date").alias("w")).first().w
    if w is None:
        w = EPOCH_WATERMARK
    since = w - dt.timedelta(days=1)
    batch = (clean(None).rows.where(F.col("sale_date") >= F.lit(since))
             .groupBy("sale_date").agg(F.count(F.lit(1)).alias("n")))
    kept = first.join(batch.select("sale_date"), "sale_date", "left_anti")
    n = kept.unionByName(batch).agg(F.sum("n").cast("long").alias("n")).first().n or 0
    return spark.createDataFrame([("daily_overlap_upsert", n)], "strategy string, rows_reflected bigint")


@releases_snapshots
def reconcile_loaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level differences between the overlap-append target and a full copy."""
    run_dir = new_run_dir(spark, "reconcile_loaded_sales")
    overlap_path = f"{run_dir}/overlap/loaded_sales"
    clean = clean_sources(spark, data_dir)
    overlap_runs(spark, clean, overlap_path)
    full_path = f"{run_dir}/full/loaded_sales"
    L.publish_clean(spark, clean(None), full_path)
    target, source = (read_or_empty(spark, path, L.TARGET_SCHEMA) for path in (overlap_path, full_path))
    return reconcile.differences(target, source)


# ------------------------------------------------------------- other tables


@releases_snapshots
def merge_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only merge of arriving customers; existing customers keep their values."""
    run_dir = new_run_dir(spark, "merge_new_customers")
    path = copy_table(spark, data_dir, "raw_customers", f"{run_dir}/raw_customers")
    arrivals = inputs.customer_arrivals(spark, data_dir)
    require_unique(arrivals, ["customer_id"], "customer arrivals")
    current = read_or_empty(spark, path, schemas.RAW_CUSTOMERS)
    merged = insert_missing(current, arrivals.select(*schemas.RAW_CUSTOMERS.fieldNames()),
                            ["customer_id"])
    publish(merged, path, schemas.RAW_CUSTOMERS)
    return read_or_empty(spark, path, schemas.RAW_CUSTOMERS)


@releases_snapshots
def assign_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number arriving sale lines consecutively after the highest landed sale id
    and write them as a table.

    Repeated deliveries of a line (same batch and line number) collapse to one
    row; lines are numbered in (batch_id, line_no) order without gaps."""
    top = (inputs.landed_sales(spark, data_dir)
           .agg(F.coalesce(F.max("sale_id"), F.lit(0).cast("long")).alias("m")))
    lines = inputs.unnumbered_sales(spark, data_dir).dropDuplicates(["batch_id", "line_no"])
    numbered = row_number_global(lines, [F.col("batch_id"), F.col("line_no")], out="sale_id",
                                 start=top.scalar() + 1)
    columns = ["sale_id", "batch_id", "line_no", "customer_id", "product_id", "sale_date", "amount"]
    path = f"{new_run_dir(spark, 'assign_sale_ids')}/numbered_sales"
    replace_rows(numbered.select(*columns), path)
    return spark.read.parquet(path).select(*columns)


@releases_snapshots
def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing targets with their declared schemas; existing ones
    are left exactly as they are."""
    run_dir = new_run_dir(spark, "ensure_tables")
    copy_table(spark, data_dir, "daily_sales", f"{run_dir}/daily_sales")
    copy_table(spark, data_dir, "load_control", f"{run_dir}/load_control")
    targets = [("daily_sales", schemas.DAILY_SALES, ()),
               ("load_control", schemas.LOAD_CONTROL, ()),
               ("loaded_sales", L.TARGET_SCHEMA, (L.PARTITION,))]
    rows = []
    for name, schema, parts in targets:
        created = ensure_table(spark, f"{run_dir}/{name}", schema, parts)
        rows.append((name, created, read_or_empty(spark, f"{run_dir}/{name}", schema).count()))
    return spark.createDataFrame(rows, "table_name string, created boolean, row_count bigint")


@releases_snapshots
def write_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set two loads' watermarks in a copy of the control table."""
    run_dir = new_run_dir(spark, "write_watermark")
    path = copy_table(spark, data_dir, "load_control", f"{run_dir}/load_control")
    control.write_watermarks(spark, path, WATERMARK_UPDATES, NOW)
    return read_or_empty(spark, path, schemas.LOAD_CONTROL)


# ------------------------------------------------------------ daily rollup


def daily_state(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str, str]:
    run_dir = new_run_dir(spark, job)
    daily_path = copy_table(spark, data_dir, "daily_sales", f"{run_dir}/daily_sales")
    control_path = copy_table(spark, data_dir, "load_control", f"{run_dir}/load_control")
    return run_dir, daily_path, control_path


def _daily(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, schemas.DAILY_SALES)


@releases_snapshots
def daily_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole rollup and its watermark; all or nothing."""
    _, daily_path, control_path = daily_state(spark, data_dir, "daily_full_refresh")
    try:
        daily.daily_full_refresh(spark, inputs.raw_sales(spark, data_dir), daily_path,
                                 control_path, NOW, DAILY_PIPELINE)
    except ContractViolation:
        pass
    return _daily(spark, daily_path)


@releases_snapshots
def daily_full_refresh_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild that quarantines rows without a sale time."""
    run_dir, daily_path, control_path = daily_state(spark, data_dir,
                                                    "daily_full_refresh_quarantine")
    daily.daily_full_refresh_quarantine(spark, inputs.raw_sales(spark, data_dir), daily_path,
                                        control_path, f"{run_dir}/quarantine", NOW,
                                        DAILY_PIPELINE)
    return _daily(spark, daily_path)


@releases_snapshots
def daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute from one day before the stored watermark and upsert."""
    _, daily_path, control_path = daily_state(spark, data_dir, "daily_incremental")
    daily.daily_incremental(spark, inputs.raw_sales(spark, data_dir), daily_path, control_path,
                            NOW, DAILY_PIPELINE)
    return _daily(spark, daily_path)


@releases_snapshots
def daily_reprocess_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute June 2024 after late or corrected data."""
    _, daily_path, _ = daily_state(spark, data_dir, "daily_reprocess_range")
    daily.daily_reprocess_range(spark, inputs.raw_sales(spark, data_dir), daily_path,
                                REPROCESS_FIRST, REPROCESS_LAST, NOW)
    return _daily(spark, daily_path)


@releases_snapshots
def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollup entry point run in incremental mode."""
    _, daily_path, control_path = daily_state(spark, data_dir, "load_daily")
    mode, n = daily.load_daily(spark, inputs.raw_sales(spark, data_dir), daily_path,
                               control_path, LOAD_MODE, NOW, DAILY_PIPELINE)
    return spark.createDataFrame([(mode, n)], "mode string, row_count bigint")



# ------------------------------------------------ expected-result SQL (DuckDB)
# Final table contents of each load scenario, stated over the input tables
# registered as views under their own names.


def _clean_source_sql(before: str | None) -> str:
    """S(t): the latest delivery of each id landed before ``before``, valid rows only."""
    cond = f"WHERE landed_at < TIMESTAMP '{before}'" if before else ""
    return f"""
    SELECT DISTINCT l.sale_id, l.customer_id, l.product_id, l.sale_date, l.amount
    FROM (SELECT * FROM landed_sales {cond}) l
    JOIN (SELECT sale_id, max(landed_at) AS t FROM landed_sales {cond} GROUP BY sale_id) m
      ON l.sale_id = m.sale_id AND l.landed_at = m.t
    WHERE l.customer_id IS NOT NULL AND l.product_id IS NOT NULL
      AND l.sale_date IS NOT NULL AND l.amount IS NOT NULL"""


CLEAN_SOURCE_SQL = _clean_source_sql(None)
CLEAN_SOURCE_AT_CUTOFF_SQL = _clean_source_sql("2024-07-01 00:00:00")
CLEAN_SOURCE_AT_CONTROL_SEED_SQL = _clean_source_sql("2024-12-11 00:00:00")

COPY_FULL_REFRESH_SQL = CLEAN_SOURCE_SQL

LANDED_QUARANTINE_SQL = """
SELECT DISTINCT l.sale_id, l.customer_id, l.product_id, l.sale_date, l.amount, l.landed_at
FROM landed_sales l
JOIN (SELECT sale_id, max(landed_at) AS t FROM landed_sales GROUP BY sale_id) m
  ON l.sale_id = m.sale_id AND l.landed_at = m.t
WHERE l.customer_id IS NULL OR l.product_id IS NULL OR l.sale_date IS NULL OR l.amount IS NULL
"""

TARGET_WATERMARK_SQL = f"""
SELECT coalesce(max(sale_date), DATE '1900-01-01') AS watermark FROM ({CLEAN_SOURCE_SQL})
"""

LOAD_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM landed_sales) AS source_rows, count(*) AS target_rows,
       min(sale_date) AS min_date, max(sale_date) AS max_date
FROM ({CLEAN_SOURCE_SQL})
"""

ROWS_PER_DAY_SQL = f"""
SELECT sale_date, count(*) AS n_rows FROM ({CLEAN_SOURCE_SQL}) GROUP BY sale_date
ORDER BY sale_date DESC
"""

_STRICT_RUNS_SQL = f"""
s1 AS ({CLEAN_SOURCE_AT_CUTOFF_SQL}), s2 AS ({CLEAN_SOURCE_SQL}),
r1 AS (SELECT * FROM s1 WHERE sale_date > DATE '1900-01-01'),
w1 AS (SELECT coalesce(max(sale_date), DATE '1900-01-01') AS w FROM r1),
c2 AS (SELECT * FROM s2 WHERE sale_date > (SELECT w FROM w1)),
ok2 AS (SELECT count(*) = 0 AS ok FROM c2 WHERE sale_id IN (SELECT sale_id FROM r1)),
t2 AS (SELECT * FROM r1 UNION ALL SELECT * FROM c2 WHERE (SELECT ok FROM ok2))"""

APPEND_INCREMENTAL_SQL = f"""
WITH {_STRICT_RUNS_SQL}
SELECT * FROM t2
"""

RERUN_CHECK_SQL = f"""
WITH {_STRICT_RUNS_SQL},
w2 AS (SELECT coalesce(max(sale_date), DATE '1900-01-01') AS w FROM t2),
c3 AS (SELECT * FROM s2 WHERE sale_date > (SELECT w FROM w2))
SELECT CASE WHEN (SELECT count(*) FROM c3 WHERE sale_id IN (SELECT sale_id FROM t2)) > 0
            THEN 0 ELSE (SELECT count(*) FROM c3) END AS rows_inserted
"""

_OVERLAP_RUNS_SQL = f"""
s1 AS ({CLEAN_SOURCE_AT_CUTOFF_SQL}), s2 AS ({CLEAN_SOURCE_SQL}),
r1 AS (SELECT * FROM s1 WHERE sale_date >= DATE '1900-01-01'),
w1 AS (SELECT coalesce(max(sale_date), DATE '1900-01-01') AS w FROM r1),
t2 AS (SELECT * FROM r1 UNION ALL
       SELECT * FROM s2 WHERE sale_date >= (SELECT w FROM w1)
                          AND sale_id NOT IN (SELECT sale_id FROM r1))"""

APPEND_OVERLAP_SQL = f"""
WITH {_OVERLAP_RUNS_SQL}
SELECT * FROM t2
"""

UPSERT_BY_ID_SQL = f"""
WITH s1 AS ({CLEAN_SOURCE_AT_CUTOFF_SQL}), s2 AS ({CLEAN_SOURCE_SQL})
SELECT * FROM s2 UNION ALL SELECT * FROM s1 WHERE sale_id NOT IN (SELECT sale_id FROM s2)
"""

APPEND_WITH_CONTROL_SQL = f"""
WITH w AS (SELECT coalesce(max(last_loaded_date), DATE '1900-01-01') AS w FROM load_control
           WHERE pipeline = 'loaded_sales'),
seed AS (SELECT * FROM ({CLEAN_SOURCE_AT_CONTROL_SEED_SQL}) WHERE sale_date <= (SELECT w FROM w))
SELECT * FROM seed UNION ALL
SELECT * FROM ({CLEAN_SOURCE_SQL}) WHERE sale_date > (SELECT w FROM w)
  AND sale_id NOT IN (SELECT sale_id FROM seed)
"""

APPEND_RUN_LOG_SQL = f"""
WITH {_STRICT_RUNS_SQL},
o1 AS ({CLEAN_SOURCE_AT_CUTOFF_SQL}),
ow AS (SELECT coalesce(max(sale_date), DATE '1900-01-01') AS w FROM o1
       WHERE sale_date >= DATE '1900-01-01'),
o2 AS (SELECT * FROM s2 WHERE sale_date >= (SELECT w FROM ow)
       AND sale_id NOT IN (SELECT sale_id FROM o1 WHERE sale_date >= DATE '1900-01-01'))
SELECT 'strict_append' AS pipeline, 1 AS run, DATE '1900-01-01' AS watermark,
       (SELECT count(*) FROM r1) AS rows_written, false AS refused
UNION ALL SELECT 'strict_append', 2, (SELECT w FROM w1),
       CASE WHEN (SELECT ok FROM ok2) THEN (SELECT count(*) FROM c2) ELSE 0 END,
       NOT (SELECT ok FROM ok2)
UNION ALL SELECT 'overlap_append', 1, DATE '1900-01-01',
       (SELECT count(*) FROM o1 WHERE sale_date >= DATE '1900-01-01'), false
UNION ALL SELECT 'overlap_append', 2, (SELECT w FROM ow), (SELECT count(*) FROM o2), false
"""

RECONCILE_LOADED_SALES_SQL = f"""
WITH {_OVERLAP_RUNS_SQL}, s AS ({CLEAN_SOURCE_SQL}),
j AS (SELECT coalesce(s.sale_id, t2.sale_id) AS sale_id,
             CASE WHEN t2.sale_id IS NULL THEN 'missing' WHEN s.sale_id IS NULL THEN 'extra'
                  WHEN s.customer_id IS DISTINCT FROM t2.customer_id
                    OR s.product_id IS DISTINCT FROM t2.product_id
                    OR s.sale_date IS DISTINCT FROM t2.sale_date
                    OR s.amount IS DISTINCT FROM t2.amount THEN 'changed' END AS status,
             s.sale_date AS source_sale_date, t2.sale_date AS target_sale_date,
             s.amount AS source_amount, t2.amount AS target_amount
      FROM s FULL OUTER JOIN t2 ON s.sale_id = t2.sale_id)
SELECT * FROM j WHERE status IS NOT NULL
"""

LATE_DATA_STRATEGY_COMPARISON_SQL = f"""
WITH d1 AS (SELECT sale_date, count(*) AS n FROM ({CLEAN_SOURCE_AT_CUTOFF_SQL}) GROUP BY 1),
dw AS (SELECT coalesce(max(sale_date), DATE '1900-01-01') - 1 AS f FROM d1),
d2 AS (SELECT sale_date, count(*) AS n FROM ({CLEAN_SOURCE_SQL})
       WHERE sale_date >= (SELECT f FROM dw) GROUP BY 1)
SELECT 'strict_append' AS strategy, (SELECT count(*) FROM ({APPEND_INCREMENTAL_SQL})) AS rows_reflected
UNION ALL SELECT 'overlap_append', (SELECT count(*) FROM ({APPEND_OVERLAP_SQL}))
UNION ALL SELECT 'upsert_by_id', (SELECT count(*) FROM ({UPSERT_BY_ID_SQL}))
UNION ALL SELECT 'full_refresh', (SELECT count(*) FROM ({CLEAN_SOURCE_SQL}))
UNION ALL SELECT 'daily_overlap_upsert',
  CAST((SELECT coalesce(sum(n), 0) FROM d1 WHERE sale_date NOT IN (SELECT sale_date FROM d2))
       + (SELECT coalesce(sum(n), 0) FROM d2) AS BIGINT)
"""

MERGE_NEW_CUSTOMERS_SQL = """
SELECT customer_id, name, signup_ts, channel FROM raw_customers
UNION ALL
SELECT customer_id, name, signup_ts, channel FROM customer_arrivals
WHERE customer_id NOT IN (SELECT customer_id FROM raw_customers)
"""

ASSIGN_SALE_IDS_SQL = """
WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM unnumbered_sales)
SELECT (SELECT coalesce(max(sale_id), 0) FROM landed_sales)
         + row_number() OVER (ORDER BY batch_id, line_no) AS sale_id,
       batch_id, line_no, customer_id, product_id, sale_date, amount
FROM lines
"""

ENSURE_TABLES_SQL = """
SELECT 'daily_sales' AS table_name, false AS created, (SELECT count(*) FROM daily_sales) AS row_count
UNION ALL SELECT 'load_control', false, (SELECT count(*) FROM load_control)
UNION ALL SELECT 'loaded_sales', true, 0
"""

WRITE_WATERMARK_SQL = """
SELECT * FROM load_control WHERE pipeline NOT IN ('daily_sales', 'new_load')
UNION ALL
SELECT p, DATE '2025-01-31', TIMESTAMP '2025-02-15 00:00:00'
FROM (VALUES ('daily_sales'), ('new_load')) v(p)
"""

_DAILY_TOTALS_SQL = """
SELECT CAST(sold_at AS DATE) AS sale_date,
       CAST(sum(coalesce(quantity, 0) * coalesce(unit_price, 0)) AS DECIMAL(18,2)) AS total_amount,
       count(*) AS sale_count, TIMESTAMP '2025-02-15 00:00:00' AS last_loaded_at
FROM raw_sales WHERE sold_at IS NOT NULL {extra} GROUP BY 1"""

DAILY_FULL_REFRESH_SQL = f"""
WITH bad AS (SELECT count(*) > 0 AS b FROM raw_sales WHERE sold_at IS NULL)
SELECT * FROM daily_sales WHERE (SELECT b FROM bad)
UNION ALL
SELECT * FROM ({_DAILY_TOTALS_SQL.format(extra='')}) WHERE NOT (SELECT b FROM bad)
"""

DAILY_FULL_REFRESH_QUARANTINE_SQL = _DAILY_TOTALS_SQL.format(extra="")

DAILY_INCREMENTAL_SQL = f"""
WITH w AS (SELECT coalesce(max(last_loaded_date), DATE '1900-01-01') AS w FROM load_control
           WHERE pipeline = 'daily_sales'),
b AS ({_DAILY_TOTALS_SQL.format(extra="AND CAST(sold_at AS DATE) >= (SELECT w FROM w) - 1")})
SELECT * FROM daily_sales WHERE sale_date NOT IN (SELECT sale_date FROM b)
UNION ALL SELECT * FROM b
"""

DAILY_REPROCESS_RANGE_SQL = f"""
WITH b AS ({_DAILY_TOTALS_SQL.format(
    extra="AND CAST(sold_at AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'")})
SELECT * FROM daily_sales WHERE sale_date NOT IN (SELECT sale_date FROM b)
UNION ALL SELECT * FROM b
"""

LOAD_DAILY_SQL = f"""
SELECT 'incremental' AS mode, count(*) AS row_count FROM ({DAILY_INCREMENTAL_SQL})
"""
