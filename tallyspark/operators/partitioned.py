"""Keyed merges into partitioned Parquet tables that rewrite only the
partitions they touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.merge import upsert
from tallyspark.sources.tables import (
    materialize,
    partition_values,
    publish_stage,
    read_or_empty,
    recover_publishes,
    stage_table,
)


def matched(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key (compared NULL-safely) is among the updates."""
    u = updates.select(*[F.col(k).alias(f"_u_{k}") for k in key])
    cond = None
    for k in key:
        e = F.col(k).eqNullSafe(F.col(f"_u_{k}"))
        cond = e if cond is None else (cond & e)
    return target.join(u, cond, "left_semi")


def changes(target: DataFrame, updates: DataFrame, key: Sequence[str], partition: str) -> DataFrame:
    """Updates that are new or differ from the target, with ``_held``, the partitions that hold their key.

    The target takes part in one join, which a small batch of updates reaches by
    broadcast; what is grouped after it is no larger than the updates."""
    row = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema if f.name not in key])
    old = matched(target, updates, key).select(*key, row.alias("_old"), F.struct(partition).alias("_place"))
    new = updates.select(*key, row.alias("_new"))
    grouped = old.unionByName(new, allowMissingColumns=True)
    grouped = grouped.groupBy(*key).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"), F.count("_old").alias("_rows"),
                                        F.collect_set("_place").alias("_held"))
    return grouped.where((F.col("_rows") != 1) | ~F.col("_old").eqNullSafe(F.col("_new"))).select(*key, "_new.*", "_held")


def _partition_folder(partition: str, value) -> str:
    return f"{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def _in_partitions(partition: str, values: set) -> Column:
    inside = F.col(partition).isin([v for v in values if v is not None])
    return inside | F.col(partition).isNull() if None in values else inside


def _rewrite(spark: SparkSession, rows: DataFrame, touched: set, path: str, schema: T.StructType,
             partition: str, before_overwrite=None) -> None:
    """Replace the ``touched`` partitions of the table by ``rows``; those without any become empty."""
    staged = stage_table(rows.hint("rebalance", partition), path, schema, [partition])
    emptied = touched - set(partition_values(spark, staged["stage"], partition))
    publish_stage(spark, staged, path, schema, [partition], True, before_overwrite,
                  [_partition_folder(partition, v) for v in emptied])


def delete_partitioned(spark: SparkSession, gone: Column, path: str, schema: T.StructType, partition: str) -> None:
    """Delete the rows for which ``gone`` is true, rewriting only the partitions that hold some.

    A condition on ``partition`` within ``gone`` spares the search the other partitions."""
    recover_publishes(spark, path, schema, [partition])
    target = read_or_empty(spark, path, schema)
    touched = {r[0] for r in target.where(gone).select(partition).distinct().collect()}
    if touched:
        kept = target.where(_in_partitions(partition, touched) & ~F.coalesce(gone, F.lit(False)))
        _rewrite(spark, kept, touched, path, schema, partition)


def upsert_partitioned(spark: SparkSession, updates: DataFrame, path: str,
                       schema: T.StructType, key: Sequence[str], partition: str,
                       before_overwrite=None) -> int:
    """Replace or insert ``updates`` (one row per key, carrying ``partition``)
    in the table at ``path``, rewriting only the touched partitions.

    Keys compare NULL-safely.  Updates that equal their row in the table are
    left out.  A touched partition is one an update lands in or one that held an
    older row of an updated key; the rewrite reads no other.  Publishes of the
    table that stopped earlier are finished first.  The updates are read twice, so
    pass a stored table if they are costly to compute.  Returns the number of new and
    changed rows.
    """
    recover_publishes(spark, path, schema, [partition])
    target = read_or_empty(spark, path, schema)
    changed = materialize(changes(target, updates, key, partition))
    n = changed.count()
    if n == 0:
        return 0
    # Partitions are bounded by their domain (months, days), so the touched set is small.
    touched = {r[0] for r in changed.select(F.explode(F.array_union("_held", F.array(F.struct(partition)))).alias("place"))
               .select(f"place.{partition}").distinct().collect()}
    updates = changed.select(*schema.fieldNames())
    merged = upsert(target.where(_in_partitions(partition, touched)), updates, key, null_safe=True)
    _rewrite(spark, merged, touched, path, schema, partition, before_overwrite)
    return n
