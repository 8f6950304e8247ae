"""Differences between two copies of the loaded sales, found by checksums first.

Both tables are read once to sum up every part, a bucket of sale ids within a
month.  Only the parts whose sums differ are read again and compared row by row,
so two tables that agree in most months cost two scans and a small join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.landed import COLUMNS, KEY, PARTITION, VALUES

#: Buckets of sale ids in each month.
BUCKETS = 256


def _bucket():
    return F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int")


def checksums(sales: DataFrame) -> DataFrame:
    """Row count, sum and exclusive-or of the row hashes of each part: ``sale_month, bucket, sums``.

    Rows are summed where they are read, so only one row a part is shuffled."""
    row = F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS])  # a hash passes over NULLs
    return (sales.select(PARTITION, _bucket().alias("bucket"), row.alias("row")).groupBy(PARTITION, "bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("row").cast("decimal(20,0)")).alias("total"), F.bit_xor("row").alias("mixed"))
            .select(PARTITION, "bucket", F.struct("n", "total", "mixed").alias("sums")))


def differing_parts(target: DataFrame, source: DataFrame) -> DataFrame:
    """Parts whose rows aren't the same in both tables: ``sale_month, bucket``."""
    both = checksums(target).unionByName(checksums(source)).groupBy(PARTITION, "bucket")
    sums = both.agg(F.count(F.lit(1)).alias("tables"), F.min("sums").alias("low"), F.max("sums").alias("high"))
    return sums.where("tables = 1 or low <> high").select(PARTITION, "bucket")


def differences(target: DataFrame, source: DataFrame) -> DataFrame:
    """Sales that the target lacks (``missing``), has alone (``extra``) or holds with other values (``changed``).

    Both tables hold one row a sale id and their month partition.  A sale that
    moved to another month makes its part differ in both months, so its two rows
    still meet."""
    parts = differing_parts(target, source).collect()  # at most BUCKETS a month, however many sales there are
    found = target.sparkSession.createDataFrame(parts, "_month date, _bucket int")
    in_months = F.col(PARTITION).isin({r[PARTITION] for r in parts} - {None})  # lets the scans skip all other months
    if any(r[PARTITION] is None for r in parts):
        in_months = in_months | F.col(PARTITION).isNull()

    def narrowed(sales: DataFrame, prefix: str) -> DataFrame:
        rows = sales.where(in_months).join(found, F.col(PARTITION).eqNullSafe(F.col("_month")) & (_bucket() == F.col("_bucket")), "left_semi")
        return rows.select(KEY, *[F.col(c).alias(f"{prefix}_{c}") for c in VALUES], F.lit(True).alias(prefix))

    both = narrowed(source, "source").join(narrowed(target, "target"), KEY, "full_outer")
    old, new = (F.struct(*[F.col(f"{side}_{c}").alias(c) for c in VALUES]) for side in ("target", "source"))
    status = (F.when(F.col("target").isNull(), "missing").when(F.col("source").isNull(), "extra")
              .when(~old.eqNullSafe(new), "changed"))
    return both.select(KEY, status.alias("status"), "source_sale_date", "target_sale_date", "source_amount",
                       "target_amount").where("status is not null")
