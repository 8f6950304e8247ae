"""Relational database tables through Spark's JDBC source.

Reads are split into ``num_partitions`` range scans on a numeric, date or
timestamp column so that executors read in parallel; writes insert in
batches from every partition.  The database driver jar must be on the
cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound: str | int | None = None, upper_bound: str | int | None = None,
                    num_partitions: int = 8, properties: Mapping[str, str] | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Read ``table``; with a partition column and bounds the read is split
    into ``num_partitions`` parallel range queries (rows outside the bounds
    still land in the first or last range)."""
    r = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
         .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        r = (r.option("partitionColumn", partition_column)
             .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
             .option("numPartitions", num_partitions))
    return r.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: Mapping[str, str] | None = None, batch_size: int = 10000,
                     num_partitions: int | None = None, truncate: bool = True) -> None:
    """Write ``df`` to ``table``.  ``mode='overwrite'`` truncates the table
    (keeping its definition) unless ``truncate`` is False; ``num_partitions``
    caps the number of concurrent connections."""
    w = (df.write.format("jdbc").option("url", url).option("dbtable", table)
         .option("batchsize", batch_size).option("truncate", str(truncate).lower()))
    if num_partitions is not None:
        w = w.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()
