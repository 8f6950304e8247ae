"""Loads of the landed sales feed into the row-level ``loaded_sales`` target.

The clean source ``S(t)`` is the feed as it stood at time ``t``: per sale id,
the row with the latest ``landed_at`` before ``t`` (exact copies count once).
An id whose latest rows disagree fails the load; an id whose kept row lacks a
required value is quarantined.  The target is Parquet partitioned by sale
month, so appends add files and merges rewrite only the months they touch.

Load strategies and what they do with late data:

* ``copy_full_refresh``  replaces the target with S(t); sees everything.
* ``append_strict``      appends rows dated after the target's latest date and
                         fails if one of them is already loaded.
* ``append_overlap``     appends rows dated on or after the latest date whose
                         id is nowhere in the target (same-day late rows kept).
* ``append_with_control`` keeps its watermark in the control table and skips
                         loaded ids, so a retry after a stop converges.
* ``upsert_by_id``       merges by id: corrections and re-sends apply.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions.dates import EPOCH_WATERMARK, month_start
from tallyspark.operators.contracts import enforce
from tallyspark.operators.dedup import latest_per_key
from tallyspark.operators.merge import loaded_keys, require_unique, unseen
from tallyspark.operators.partitioned import upsert_partitioned
from tallyspark.plans import checks, control
from tallyspark.sources.tables import (
    append_rows,
    materialize_observed,
    partition_values,
    read_or_empty,
    publish,
    recover_publishes,
    table_exists,
)

KEY = "sale_id"
VALUES = ("customer_id", "product_id", "sale_date", "amount")
COLUMNS = [KEY, *VALUES]
#: Condition on sales that have every required value.
COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in VALUES)
PARTITION = "sale_month"
TARGET_SCHEMA = T.StructType(schemas.LOADED_SALES.fields + [T.StructField(PARTITION, T.DateType())])


@dataclass
class CleanSource:
    rows: DataFrame          # one valid row per sale id (LOADED_SALES columns)
    quarantined: DataFrame   # kept rows with a NULL required value
    conflicts: DataFrame     # ids whose latest deliveries disagree
    conflict_count: int | None = None   # known when the snapshot was written


@dataclass
class LoadResult:
    watermark: dt.date | None
    rows_written: int
    max_date: dt.date | None = None
    failed: str | None = None


def clean_source(landed: DataFrame, as_of: dt.datetime | None = None,
                 snapshot: bool = True) -> CleanSource:
    """S(as_of): the latest delivery of each id landed before ``as_of``.

    With ``snapshot`` the per-id result is written once to the shared work
    folder, so the validation and the load read the same snapshot and the
    feed is aggregated a single time."""
    src = landed if as_of is None else landed.where(F.col("landed_at") < F.lit(as_of))
    latest = latest_per_key(src, KEY, "landed_at", VALUES, with_conflict_flag=True)
    count = None
    per_id = latest.rows
    if snapshot:
        per_id, stats = materialize_observed(per_id, {"conflicts": F.count_if(F.col("_conflict"))})
        count = int(stats.get("conflicts") or 0)
    valid = F.col(VALUES[0]).isNotNull()
    for c in VALUES[1:]:
        valid = valid & F.col(c).isNotNull()
    return CleanSource(per_id.where(valid).select(*COLUMNS),
                       per_id.where(~valid).select(*COLUMNS, "landed_at"),
                       per_id.where(F.col("_conflict")).select(KEY), count)


def check_source(src: CleanSource) -> None:
    """Refuse a source whose latest deliveries of an id disagree (the count
    observed on the snapshot write avoids another pass when it is zero)."""
    if src.conflict_count == 0:
        return
    enforce(src.conflicts, "landed feed: different rows share an id's latest landing time")


def with_partition(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS).withColumn(PARTITION, month_start("sale_date"))


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """The loaded target (empty if it was never written), without its partition column."""
    return read_or_empty(spark, path, TARGET_SCHEMA).select(*COLUMNS)


def target_watermark(target: DataFrame) -> dt.date:
    """Latest sale date of the target, or 1900-01-01 when it is empty."""
    return target.agg(F.coalesce(F.max("sale_date"), F.lit(EPOCH_WATERMARK)).alias("w")).first().w


def stored_watermark(spark: SparkSession, path: str) -> dt.date:
    """Latest sale date of the stored target, reading only its newest month.

    The month partitions are listed from the folder names and probed, newest
    first, until one holds a date; the whole table is scanned only when the
    listing is unavailable.  A target that was never written reads as 1900-01-01."""
    if not table_exists(spark, path):
        return EPOCH_WATERMARK
    months = partition_values(spark, path, PARTITION)
    full = read_or_empty(spark, path, TARGET_SCHEMA)
    for m in months:
        w = (full.where(F.col(PARTITION) == F.lit(m))
             .agg(F.max("sale_date").alias("w")).first().w)
        if w is not None:
            return w
    return target_watermark(full)


def _append(df: DataFrame, path: str) -> dict:
    return append_rows(with_partition(df).hint("rebalance", PARTITION), path, [PARTITION],
                       metrics={"max_date": F.max("sale_date")})


QUARANTINE_SCHEMA = T.StructType(schemas.LOADED_SALES.fields
                                 + [T.StructField("landed_at", T.TimestampNTZType())])
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("pipeline", T.StringType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("watermark", T.DateType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("refused", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def quarantine_path(path: str) -> str:
    """Where a full copy of ``path`` keeps the ids it set aside."""
    return path.rstrip("/") + "__quarantine"


def copy_full_refresh(spark: SparkSession, landed: DataFrame, path: str,
                      as_of: dt.datetime | None = None, whole_contract: bool = False) -> LoadResult:
    """Replace the target with every valid row of S(as_of), and the target's
    quarantine table with the kept rows that lack a required value.

    Both are staged in full before they are overwritten, so after a stop the
    next load finds either the old rows or all new ones.  With ``whole_contract``
    the feed is refused if it breaks any rule of its declared contract, instead
    of being cleaned."""
    if whole_contract:
        enforce(checks.validate_landed_sales(landed), "landed feed")
    return publish_clean(spark, clean_source(landed, as_of), path)


def publish_clean(spark: SparkSession, src: CleanSource, path: str) -> LoadResult:
    """Replace the target and its quarantine table with those of a clean source,
    which several loads may share."""
    check_source(src)
    recover_publishes(spark, path, TARGET_SCHEMA, [PARTITION])
    recover_publishes(spark, quarantine_path(path), QUARANTINE_SCHEMA)
    publish(src.quarantined, quarantine_path(path), QUARANTINE_SCHEMA)
    out = publish(with_partition(src.rows).hint("rebalance", PARTITION), path, TARGET_SCHEMA, [PARTITION],
                  metrics={"max_date": F.max("sale_date")})
    return LoadResult(None, out["rows"], out.get("max_date"))


def record_run(spark: SparkSession, log_path: str, pipeline: str, run: int,
               result: LoadResult, now: dt.datetime) -> None:
    """Append one row per load run to a load log table: the watermark read,
    the rows written and, for a refused run, why."""
    row = (pipeline, run, result.watermark, result.rows_written, result.failed is not None,
           result.failed, now)
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def append_strict(spark: SparkSession, source: DataFrame, path: str) -> LoadResult:
    """Append source rows dated strictly after the target's latest date.

    If one of them carries an id that is already loaded the load fails before
    writing and the target is unchanged."""
    recover_publishes(spark, path, TARGET_SCHEMA, [PARTITION])
    target = read_target(spark, path)
    w = stored_watermark(spark, path)
    candidates = source.where(F.col("sale_date") > F.lit(w))
    clash = loaded_keys(target, candidates, [KEY])
    enforce(clash, "strict append: ids already loaded")
    out = _append(candidates, path)
    return LoadResult(w, out["rows"], out.get("max_date"))


def append_overlap(spark: SparkSession, source: DataFrame, path: str,
                   watermark: dt.date | None = None) -> LoadResult:
    """Append source rows dated on or after the target's latest date whose id
    is nowhere in the target.  A ``watermark`` from elsewhere takes the place
    of the target's latest date."""
    recover_publishes(spark, path, TARGET_SCHEMA, [PARTITION])
    target = read_target(spark, path)
    w = watermark or stored_watermark(spark, path)
    new = unseen(source.where(F.col("sale_date") >= F.lit(w)), target, [KEY])
    out = _append(new, path)
    return LoadResult(w, out["rows"], out.get("max_date"))


def append_with_control(spark: SparkSession, source: DataFrame, path: str, control_path: str,
                        pipeline: str, now: dt.datetime) -> LoadResult:
    """Append rows dated after the stored watermark whose id is not loaded,
    then move the watermark to the target's latest date if that is later (data
    first, watermark last; a retry after a stop skips what was already written
    and still moves the watermark)."""
    recover_publishes(spark, path, TARGET_SCHEMA, [PARTITION])
    recover_publishes(spark, control_path, schemas.LOAD_CONTROL)
    ctl = read_or_empty(spark, control_path, schemas.LOAD_CONTROL)
    w = control.read_watermark(ctl, pipeline)
    target = read_target(spark, path)
    new = unseen(source.where(F.col("sale_date") > F.lit(w)), target, [KEY])
    out = _append(new, path)
    latest = stored_watermark(spark, path)
    if latest > w:
        control.write_watermarks(spark, control_path, [(pipeline, latest)], now)
    return LoadResult(w, out["rows"], out.get("max_date"))


def upsert_by_id(spark: SparkSession, source: DataFrame, path: str,
                 source_is_unique: bool = False) -> LoadResult:
    """Merge ``source`` into the target by sale id: an id in both takes the
    source row, a new id is inserted, a target-only id keeps its row.

    Only rows that are new or changed are merged, and only the months they
    touch (including the old month of an id whose date moved) are rewritten.
    A second merge of the same source finds nothing changed and writes
    nothing.  A source that may repeat an id is refused; ``source_is_unique``
    skips that check for sources unique by construction, such as the rows of
    a clean source (one aggregate row per id)."""
    recover_publishes(spark, path, TARGET_SCHEMA, [PARTITION])
    if not source_is_unique:
        require_unique(source, [KEY], "upsert source")
    n = upsert_partitioned(spark, with_partition(source), path, TARGET_SCHEMA, [KEY], PARTITION)
    return LoadResult(None, n)
