"""Parquet tables with declared schemas, and the write paths of the loads.

Plain Parquet has no transactions, so every rewrite goes through a staged
publish: the new contents are written to a staging folder first, an entry in
the table's publish log records that the stage is complete, the target is
overwritten from the stage, and a second entry records that the publish
ended.  A job that stops in between leaves a complete stage behind, and
``recover_publishes`` finishes it before the next load reads the target.

Appends write straight into the table, under a name of their own.  Their rows
count once a marker commits that name.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_path(data_dir: str, name: str) -> str:
    """Location of an input table named ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _type_str(t: T.DataType) -> str:
    return t.simpleString()


def check_file_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail when the stored files lack a declared column or hold another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif _type_str(stored[f.name]) != _type_str(f.dataType):
            problems.append(
                f"column {f.name} is {_type_str(stored[f.name])}, declared {_type_str(f.dataType)}")
    if problems:
        raise ValueError(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               verify: bool = True) -> DataFrame:
    """Read a Parquet table with its declared schema (never inferred).

    With ``verify`` the file footers are compared with the declaration first,
    so a missing or retyped column fails the read instead of reading as NULL.
    """
    if verify:
        check_file_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it
    (HDFS, object stores and local disks alike)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        pass
    try:
        spark.read.format("parquet").schema(T.StructType([])).load(path)
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return False
        raise


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(spark: SparkSession, path: str, column: str) -> list:
    """Values of a date or whole-number partition column of the table at ``path``, newest
    or largest first, read from the folder names (no data files are opened); a NULL
    partition is listed last as None.  Returns an empty list when the table
    is missing or not partitioned."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        prefix = f"{column}="
        values, has_null = [], False
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                raw = name[len(prefix):]
                if raw == NULL_PARTITION:
                    has_null = True
                    continue
                try:
                    values.append(int(raw) if raw.lstrip("-").isdigit() else dt.date.fromisoformat(raw))
                except ValueError:
                    continue
        return sorted(values, reverse=True) + ([None] if has_null else [])
    except Exception:
        return []


APPEND_PREFIX = "append_"


def _commits_folder(path: str) -> str:
    return path.rstrip("/") + "__appends"


def _committed_appends(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the appends to ``path`` that were committed, or None if nothing was ever appended."""
    fs, folder = _fs(spark, _commits_folder(path))
    if not fs.exists(folder):
        return None
    return [st.getPath().getName() for st in fs.listStatus(folder) if st.getPath().getName().startswith(APPEND_PREFIX)]


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a target table, or an empty one with the declared schema if it does
    not exist yet (a first load starts from an empty target).

    Rows of an append count only once it is committed.  The commits are listed
    before the files, so an append is read whole or not at all, even while it runs."""
    committed = _committed_appends(spark, path)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    if committed is None:
        return table
    file_name = F.col("_metadata.file_name")
    name = F.substring(file_name, 1, len(APPEND_PREFIX) + 32)
    return table.where(~F.startswith(file_name, F.lit(APPEND_PREFIX)) | name.isin(committed)).select(*schema.fieldNames())


_SNAPSHOT_SCOPES: list[list[str]] = []


@contextmanager
def snapshot_scope(spark: SparkSession):
    """Delete the snapshots that ``materialize`` writes inside this block when
    it ends.  Use it around work whose results are read from published
    tables only, never from a snapshot: the snapshots are folders this run
    created itself, and at scale each can be as large as its input."""
    created: list[str] = []
    _SNAPSHOT_SCOPES.append(created)
    try:
        yield
    finally:
        _SNAPSHOT_SCOPES.pop()
        for path in created:
            try:
                fs, hpath = _fs(spark, path)
                fs.delete(hpath, True)
            except Exception:
                pass


def _snapshot_path(spark: SparkSession) -> str:
    from tallyspark.workspace import work_root

    path = f"{work_root(spark)}/tallyspark/_materialized/{uuid.uuid4().hex}"
    if _SNAPSHOT_SCOPES:
        _SNAPSHOT_SCOPES[-1].append(path)
    return path


def materialize_observed(df: DataFrame, metrics: dict) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate ``metrics`` (plus ``rows``)
    observed while writing, so no second job reads the snapshot for them."""
    spark = df.sparkSession
    path = _snapshot_path(spark)
    obs = Observation(f"snapshot_{uuid.uuid4().hex[:8]}")
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in metrics.items()]
    df.observe(obs, *aggs).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), dict(obs.get)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read
    it back: cuts the lineage, fixes a snapshot that several later steps can
    read consistently, and survives the loss of executors.  Unlike a reliable
    RDD checkpoint it computes ``df`` in a single pass."""
    spark = df.sparkSession
    path = _snapshot_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = (), seed: DataFrame | None = None) -> bool:
    """Create ``path`` with ``schema`` if it is missing, empty or holding the rows of ``seed``.

    An existing table is never touched, rows or schema.  A stop while the seed
    rows are written leaves no table or a publish that the next call finishes.
    Returns True when this call created it.
    """
    recover_publishes(spark, path, schema, partition_by)
    if table_exists(spark, path):
        return False
    if seed is not None:
        publish(seed, path, schema, partition_by)
        return True
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return True


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                metrics: dict | None = None) -> dict:
    """Append ``df`` to the table at ``path``, all rows or none.

    The files carry the append's name, and ``read_or_empty`` leaves them out
    until a marker of that name commits them.  So what a stopped append has
    written never counts, and the load that runs again appends every row.
    Returns ``rows`` written plus any aggregate ``metrics``, observed on the
    write itself so the rows are computed once.
    """
    spark, name = df.sparkSession, f"{APPEND_PREFIX}{uuid.uuid4().hex}"
    fs, folder = _fs(spark, _commits_folder(path))
    fs.mkdirs(folder)  # from here on readers ask for commits
    obs = Observation(name)
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (metrics or {}).items()]
    w = df.observe(obs, *aggs).write.mode("append").option("mapreduce.output.basename", name)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    _write_marker(spark, _commits_folder(path), name)
    result = dict(obs.get)
    result["rows"] = int(result.get("rows", 0) or 0)
    return result


def replace_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 metrics: dict | None = None, schema: T.StructType | None = None) -> dict:
    """Overwrite the whole table with ``df`` (static overwrite: partitions that
    ``df`` has no rows for disappear too).

    For rebuilds whose contents do not depend on the old table: a stop during
    the overwrite is repaired by running the rebuild again.  ``df`` must not
    read ``path``.  Returns ``rows`` plus any aggregate ``metrics``."""
    if schema is not None:
        df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (metrics or {}).items()]
    w = df.observe(obs, *aggs).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    w.parquet(path)
    result = dict(obs.get)
    result["rows"] = int(result.get("rows", 0) or 0)
    return result


def _staging_root(path: str) -> str:
    return path.rstrip("/") + "__staging"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


READY_MARKER = "_READY"
PUBLISHED_MARKER = "_PUBLISHED"


def _write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Put a small file into a stage; it appears whole or not at all."""
    fs, _ = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = fs.create(path(f"{folder}/{name}.tmp"), True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(path(f"{folder}/{name}.tmp"), path(f"{folder}/{name}"))


def _pending_stages(spark: SparkSession, path: str) -> list[tuple[str, dict]]:
    """Ready stages of ``path`` that were never marked published, oldest
    first, each with what its publish has to do."""
    fs, root = _fs(spark, _staging_root(path))
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    pending = []
    for st in fs.listStatus(root):
        ready = jvm.org.apache.hadoop.fs.Path(st.getPath(), READY_MARKER)
        if not fs.exists(ready) or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), PUBLISHED_MARKER)):
            continue
        stream = fs.open(ready)
        plan = json.loads(bytes(stream.readAllBytes()).decode())
        stream.close()
        pending.append((fs.getFileStatus(ready).getModificationTime(), st.getPath().toString(), plan))
    return [(stage, plan) for _, stage, plan in sorted(pending, key=lambda p: p[:2])]


def _overwrite_from(spark: SparkSession, stage: str, path: str, schema: T.StructType,
                    partition_by: Sequence[str], plan: dict) -> None:
    """Overwrite the table from a stage.  A dynamic overwrite leaves partitions
    alone that the stage lacks, so those the merge emptied are overwritten
    with no rows, one by one."""
    w = spark.read.schema(schema).parquet(stage).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic" if plan["dynamic"] else "static")
    w.parquet(path)
    rest = T.StructType([f for f in schema.fields if f.name not in partition_by])
    for folder in plan["emptied"]:
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def stage_table(df: DataFrame, path: str, schema: T.StructType,
                partition_by: Sequence[str] = (), metrics: dict | None = None) -> dict:
    """Write ``df`` completely to a new staging folder of the table at
    ``path`` and log it.  Returns ``stage`` (its folder), ``run_id``, ``rows``
    and any aggregate ``metrics``."""
    spark = df.sparkSession
    run_id = uuid.uuid4().hex
    stage = f"{_staging_root(path)}/{run_id}"
    ordered = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    obs = Observation(f"stage_{run_id[:8]}")
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (metrics or {}).items()]
    w = ordered.observe(obs, *aggs).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(stage)
    result = dict(obs.get)
    result["rows"] = int(result.get("rows", 0) or 0)
    result["stage"], result["run_id"] = stage, run_id
    return result


def publish_stage(spark: SparkSession, staged: dict, path: str, schema: T.StructType,
                  partition_by: Sequence[str] = (), dynamic: bool = False,
                  before_overwrite=None, emptied: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path`` from a written stage, then delete the stage.

    The stage counts as ready only once a marker names the overwrite mode and
    the partition folders that the merge ``emptied``.  A ready stage is what a
    stopped publish leaves behind, and ``recover_publishes`` finishes it."""
    stage, plan = staged["stage"], {"dynamic": dynamic, "emptied": list(emptied)}
    _write_marker(spark, stage, READY_MARKER, json.dumps(plan))
    if before_overwrite is not None:
        before_overwrite(stage)
    _overwrite_from(spark, stage, path, schema, partition_by, plan)
    _write_marker(spark, stage, PUBLISHED_MARKER)
    fs, folder = _fs(spark, stage)
    fs.delete(folder, True)


def publish(df: DataFrame, path: str, schema: T.StructType,
            partition_by: Sequence[str] = (), dynamic: bool = False,
            before_overwrite=None, metrics: dict | None = None) -> dict:
    """Replace the table at ``path`` with ``df`` through a staged copy.

    ``df`` may read the target itself: it is fully written to the stage before
    the target is touched.  With ``dynamic`` only the partitions present in
    ``df`` are replaced.  Returns the observed metrics of the published rows:
    ``rows`` plus any aggregate columns given in ``metrics``.
    ``before_overwrite(stage_path)`` is called between staging and
    overwriting (a stop there is what ``recover_publishes`` repairs).
    """
    staged = stage_table(df, path, schema, partition_by, metrics)
    publish_stage(df.sparkSession, staged, path, schema, partition_by, dynamic, before_overwrite)
    return staged


def recover_publishes(spark: SparkSession, path: str, schema: T.StructType,
                      partition_by: Sequence[str] = ()) -> int:
    """Finish publishes of ``path`` that were staged but never completed,
    oldest first, each with the overwrite mode it was started with.  Returns
    how many were finished."""
    pending = _pending_stages(spark, path)
    for stage, plan in pending:
        _overwrite_from(spark, stage, path, schema, partition_by, plan)
        _write_marker(spark, stage, PUBLISHED_MARKER)
    return len(pending)
