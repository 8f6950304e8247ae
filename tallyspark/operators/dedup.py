"""The latest version of each key, with conflicting versions detected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_REVERSIBLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
               T.DoubleType, T.FloatType, T.DateType)


@dataclass
class Latest:
    rows: DataFrame        # one row per key: the key, ``order_col`` and ``values``
    conflicts: DataFrame   # keys whose latest ``order_col`` carries different values


def _reversed(c: str, dtype: T.DataType) -> Column:
    """A sort key that orders ``c`` the other way round, NULL last instead of first."""
    value = F.unix_date(F.col(c)) if isinstance(dtype, T.DateType) else F.col(c)
    return F.struct(F.col(c).isNull().alias("n"), (-value).alias("v"))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str,
                   values: Sequence[str], with_conflict_flag: bool = False) -> Latest:
    """Keep, per key, the row with the greatest ``order_col``.

    Exact copies count once; keys where different rows share the greatest
    ``order_col`` are reported in ``conflicts`` rather than resolved.

    One aggregation does both: ``max(struct(order, values))`` picks the
    greatest value tuple among the latest rows, and the same maximum over a
    reversed ordering of the values picks the smallest one; they differ
    exactly when the latest rows disagree.  The aggregation combines
    map-side, so a key on a third of all rows costs one partial row per task.
    Value types without a reversed ordering fall back to a join.  With
    ``with_conflict_flag`` the rows also carry a boolean ``_conflict``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    vals = list(values)
    types = {f.name: f.dataType for f in df.schema.fields}
    hi = F.max(F.struct(F.col(order_col), *[F.col(v) for v in vals])).alias("_hi")
    if all(isinstance(types[v], _REVERSIBLE) for v in vals):
        lo = F.max(F.struct(F.col(order_col).alias("t"),
                            *[_reversed(v, types[v]).alias(v) for v in vals],
                            *[F.col(v).alias(f"_raw_{v}") for v in vals])).alias("_lo")
        best = df.groupBy(*keys).agg(hi, lo)
        same = F.lit(True)
        for v in vals:
            same = same & F.col(f"_hi.{v}").eqNullSafe(F.col(f"_lo._raw_{v}"))
        extra = [(~same).alias("_conflict")] if with_conflict_flag else []
        rows = best.select(*keys, *[F.col(f"_hi.{c}").alias(c) for c in [order_col, *vals]],
                           *extra)
        conflicts = best.where(~same).select(*keys)
        return Latest(rows, conflicts)
    best = df.groupBy(*keys).agg(hi)
    rows = best.select(*keys, *[F.col(f"_hi.{c}").alias(c) for c in [order_col, *vals]])
    differs = F.lit(False)
    for v in vals:
        differs = differs | ~F.col(f"d.{v}").eqNullSafe(F.col(f"b._hi.{v}"))
    on = F.lit(True)
    for k in keys:
        on = on & (F.col(f"d.{k}") == F.col(f"b.{k}"))
    conflicts = (df.alias("d").join(best.alias("b"), on)
                 .where((F.col(f"d.{order_col}") == F.col(f"b._hi.{order_col}")) & differs)
                 .select(*[F.col(f"d.{k}").alias(k) for k in keys])
                 .distinct())
    if with_conflict_flag:
        flagged = conflicts.withColumn("_conflict", F.lit(True))
        rows = (rows.join(flagged, keys, "left")
                .withColumn("_conflict", F.coalesce("_conflict", F.lit(False))))
    return Latest(rows, conflicts)
