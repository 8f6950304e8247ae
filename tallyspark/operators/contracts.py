"""Contract checks run before a load changes its target.

Parquet enforces neither keys nor NOT NULL, so a load first computes a
violation report -- one row per (rule, column, key) -- and refuses to write
when it is not empty.  Each rule is one aggregation with map-side combining,
so a key repeated on a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import text_length

REPORT_COLUMNS = ["rule", "column_name", "key", "n_rows"]


class ContractViolation(Exception):
    """A batch broke its table's contract; the target was left unchanged."""


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"),
                    F.col(key).alias("key"), "n_rows"))


def _flagged(df: DataFrame, key: str, flags: Mapping[str, object], rule: str) -> DataFrame:
    """Rows of ``rule``: per (flagged column, key), the rows where the flag holds.

    All columns are checked in one pass: each row carries the array of its
    flagged column names, which is exploded and counted.
    """
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    return (df.select(F.col(key).alias("key"), F.explode(names).alias("column_name"))
            .groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(rule).alias("rule"), "column_name", "key", "n_rows"))


def null_values(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    cols = [c for c in required if c != key]
    return _flagged(df, key, {c: F.col(c).isNull() for c in cols}, "null_value")


def too_long(df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    return _flagged(df, key, {c: text_length(c) > n for c, n in limits.items()}, "too_long")


def violation_report(df: DataFrame, key: str, required: Sequence[str] = (),
                     limits: Mapping[str, int] | None = None,
                     check_duplicates: bool = True) -> DataFrame:
    """All violations of a batch as (rule, column_name, key, n_rows)."""
    parts = []
    if check_duplicates:
        parts.append(duplicate_keys(df, key))
    if [c for c in required if c != key]:
        parts.append(null_values(df, key, required))
    if limits:
        parts.append(too_long(df, key, limits))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame, what: str) -> None:
    """Raise ContractViolation if ``report`` has any row (reads at most 5)."""
    sample = report.limit(5).collect()
    if sample:
        raise ContractViolation(f"{what}: contract violated, e.g. {[r.asDict() for r in sample]}")
