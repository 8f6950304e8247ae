"""Keyed merges into catalog tables that are bucketed by their key.

The rows of a bucketed table lie in files by a hash of the key.  A merge therefore
joins the updates where the table's rows lie: only the updates are shuffled.  The
table is partitioned too, and a merge rewrites only the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import materialize

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def create_bucketed(df: DataFrame, table: str, path: str, key: str, partition: str, buckets: int) -> None:
    """Write ``df`` as the new catalog table ``table`` at ``path``.

    Choose ``buckets`` for the size the table will have: a task reads one bucket."""
    (df.repartition(buckets, key).write.partitionBy(partition).bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(table))


@contextmanager
def _partition_overwrite(spark: SparkSession):
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def changes(target: DataFrame, updates: DataFrame, key: str, values: Sequence[str], partition: str) -> DataFrame:
    """Updates that are new or differ from the target, with ``_held``, the partitions that hold their key.

    One join with the target, which stays where it lies, and one aggregation on the
    same key, which needs no further shuffle."""
    held = target.select(F.col(key).alias("_key"), F.col(partition).alias("_partition"), F.struct(*values).alias("_old"))
    joined = updates.join(held, F.col(key) == F.col("_key"), "left")
    same = F.col("_old").isNotNull() & F.struct(*values).eqNullSafe(F.col("_old"))
    grouped = joined.groupBy(key).agg(F.first(F.struct(*values, partition)).alias("_new"), F.bool_and(same).alias("_same"),
                                      F.count(F.lit(1)).alias("_rows"), F.collect_set("_partition").alias("_held"))
    return grouped.where(~F.col("_same") | (F.col("_rows") > 1)).select(key, "_new.*", "_held")


def merged(target: DataFrame, changed: DataFrame, key: str, partition: str) -> DataFrame:
    """The target's rows with those of ``changed`` in place of theirs, still laid out by key."""
    new = changed.select(F.col(key).alias("_key"), F.struct(*target.columns).alias("_new"), F.array_min("_held").alias("_first"))
    old = target.select(key, F.struct(*target.columns).alias("_old"))
    both = old.join(new, F.col(key) == F.col("_key"), "full_outer")
    once = F.col("_new").isNull() | F.col("_old").isNull() | (F.col(f"_old.{partition}") == F.col("_first"))
    return both.where(once).select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")


def upsert_bucketed(spark: SparkSession, table: str, updates: DataFrame, key: str, partition: str) -> int:
    """Merge ``updates``, one row for each key and none of them NULL, into the bucketed ``table``.

    Partitions that an update leaves or enters are rewritten.  Spark replaces each of
    them whole; if it stops between two of them, the same merge run again finds what
    is missing, or held twice, and ends with the same table.  Returns the number of
    new and changed rows."""
    target = spark.table(table)
    columns = target.columns
    values = [c for c in columns if c not in (key, partition)]
    changed = materialize(changes(target, updates.select(*columns), key, values, partition))
    count = changed.count()
    if not count:
        return 0
    # Partitions are bounded by their domain, such as months.
    touched = [r[0] for r in changed.select(F.explode(F.array_union("_held", F.array(partition)))).distinct().collect()]
    rewritten, filled = merged(target.where(F.col(partition).isin(touched)), changed, key, partition), Observation()
    with _partition_overwrite(spark):
        rewritten.observe(filled, F.collect_set(partition).alias("partitions")).write.mode("overwrite").insertInto(table)
    for value in set(touched) - set(filled.get["partitions"]):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition} = '{value}')")
    return count
