"""Merges by key on tables without MERGE: anti-joins and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_unique(source: DataFrame, key: Sequence[str], what: str = "merge source") -> None:
    """Refuse a merge whose source repeats a key (one aggregation, combined
    map-side; reads at most five offending keys)."""
    from tallyspark.operators.contracts import ContractViolation

    dup = source.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ContractViolation(f"{what}: repeated keys, e.g. {[r.asDict() for r in dup]}")


def stamp_audit(df: DataFrame, column: str, now) -> DataFrame:
    """Set a load-time column to ``now`` on every written row; rows arriving
    without the column get it too (the column default)."""
    value = F.lit(now).cast("timestamp_ntz")
    if column in df.columns:
        return df.withColumn(column, F.coalesce(value, F.col(column)))
    return df.withColumn(column, value)


def insert_missing(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert-only merge: target rows keep their values; source rows whose key
    is not in the target are added."""
    new = source.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def _null_safe_anti(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key])
    cond = None
    for k in key:
        e = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else (cond & e)
    return left.join(r, cond, "left_anti")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str],
           null_safe: bool = False) -> DataFrame:
    """Matched keys take the source row, new keys are inserted, target-only
    keys keep their row.  With ``null_safe`` a NULL key matches a NULL key."""
    if null_safe:
        kept = _null_safe_anti(target, source, key)
    else:
        kept = target.join(source.select(*key), list(key), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def loaded_keys(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys of ``source`` that the target already holds.

    Written as a semi-join that streams the target and probes the source's
    keys, so when the source is a small incremental batch adaptive execution
    broadcasts it and the target is only scanned, never shuffled."""
    return target.select(*key).join(source.select(*key), list(key), "left_semi")


def unseen(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Source rows whose key appears nowhere in the target (the anti-join then
    runs between the source and the few keys it shares with the target)."""
    return source.join(loaded_keys(target, source, key), list(key), "left_anti")
