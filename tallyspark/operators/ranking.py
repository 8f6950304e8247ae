"""Global numbering and ranking without a single-partition window.

A window with no PARTITION BY moves every row into one task.  These operators
instead range-partition the rows into ordered buckets, number rows inside each
bucket, and add the bucket's offset, computed from per-bucket counts (one row
per bucket, so its size is bounded by the bucket count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _bucket_count(df: DataFrame, rows_per_bucket: int) -> int:
    n = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(n))


def row_number_global(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                      start: Column | int = 1, buckets: int | None = None) -> DataFrame:
    """Number all rows consecutively in ``order`` (1, 2, … plus ``start - 1``).

    ``order`` must be a total order for the numbering to be deterministic.
    The bucketed rows are written once to the shared work folder so that the
    counts and the rows see the same bucket assignment.
    """
    nb = buckets or _bucket_count(df, 0)
    ids = (df.repartitionByRange(nb, *order)
           .sortWithinPartitions(*order)
           .withColumn("_mid", F.monotonically_increasing_id()))
    ids = (ids.withColumn("_bucket", F.shiftright("_mid", _LOCAL_BITS))
           .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1) + 1)
           .drop("_mid"))
    ids = materialize(ids)
    counts = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ids.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_local") + start_col - 1).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def dense_rank_global(df: DataFrame, value: str, descending: bool = True,
                      out: str = "rank") -> DataFrame:
    """Dense rank of ``value`` over the whole frame (equal values share a rank,
    no gaps).  Distinct values are numbered with ``row_number_global`` and
    joined back on the value; NULL values get a NULL rank."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    order = [F.col(value).desc()] if descending else [F.col(value).asc()]
    ranked = row_number_global(distinct, order, out=out).withColumn(out, F.col(out).cast("int"))
    return df.join(ranked, value, "left")
