"""Windows, top-k, running totals, string aggregation and lateral splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import split_keep_empty


def trailing_window(df: DataFrame, date_col: str, days: int,
                    anchor: Column | None = None, upper_bound: bool = False) -> DataFrame:
    """Rows dated on or after ``anchor - days`` (so ``days + 1`` dates).

    Without an explicit ``anchor`` the window ends at the latest non-NULL date
    of ``df`` itself.  That one value is computed first (a one-row aggregate
    over a single column) and the window is then applied as a literal bound,
    which Spark pushes into the Parquet scan so that row groups outside the
    window are skipped.  ``upper_bound`` also drops rows dated after the
    anchor.  With no dated rows at all the window is empty.
    """
    if anchor is None:
        latest = df.agg(F.max(date_col).alias("a")).first().a
        if latest is None:
            return df.where(F.lit(False))
        anchor = F.lit(latest)
    cond = F.col(date_col) >= F.date_sub(anchor, days)
    if upper_bound:
        cond = cond & (F.col(date_col) <= anchor)
    return df.where(cond)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; ties never add rows.

    Planned as a take-ordered: every partition keeps its own best ``n`` and
    only those meet in the final step.
    """
    return df.orderBy(*order).limit(n)


def dense_rank_of_top(df: DataFrame, value: str, order: Sequence[Column], n: int,
                      rank_col: str = "rank") -> DataFrame:
    """Limit to the top ``n`` rows first, then dense-rank those ``n`` rows.

    A sorted prefix keeps the dense ranks it had in the whole set, so ranking
    after the limit is exact and only ever sees ``n`` rows.
    """
    top = top_n(df, order, n)
    w = Window.orderBy(F.col(value).desc())
    return top.withColumn(rank_col, F.dense_rank().over(w).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    place_col: str = "place") -> DataFrame:
    """The first ``n`` rows of every group, numbered 1..n (ties get distinct places).

    Spark plans the ``row_number() <= n`` filter as a group limit that is also
    applied before the shuffle, so each group ships at most ``n`` rows per map
    task however large it is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(place_col, F.row_number().over(w).cast("int"))
            .where(F.col(place_col) <= n))


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                  value: str, out: str, cast: str = "decimal(38,2)") -> DataFrame:
    """Cumulative sum over a ROWS frame from the first row to the current one."""
    w = (Window.partitionBy(*partition).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w).cast(cast))


def ordered_string_agg(value: Column | str, order: Column | str, sep: str) -> Column:
    """Aggregate: the group's values concatenated with ``sep`` in ``order``
    (NULL values skipped).  The group's values meet in one task, so use it on
    groups of bounded size, such as the words of one name."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    pairs = F.array_sort(F.collect_list(F.struct(o.alias("o"), v.alias("v"))))
    return F.array_join(F.transform(pairs, lambda x: x["v"]), sep)


def lateral_split(df: DataFrame, col: Column, sep: str, pos_col: str = "ordinal",
                  token_col: str = "token") -> DataFrame:
    """One row per piece of ``col`` split on ``sep`` (empty pieces kept), with
    its 1-based position."""
    return (df.select("*", F.posexplode(split_keep_empty(col, sep)).alias("_pos", token_col))
            .withColumn(pos_col, (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))

def running_total_by_block(df: DataFrame, key: str, block: Column, order: Sequence[str],
                           value: str, out: str) -> DataFrame:
    """Running total of ``value`` for each ``key`` that spreads a busy key over many tasks.

    ``block`` cuts the rows of a key into runs that follow its order, such as
    days.  The blocks are summed first, and a window over those few sums tells
    what precedes each block; then every block is totalled by itself.  Rows equal
    in ``order`` share the total that includes them all.  NULL keys form one key,
    and NULL blocks come first."""
    # Keys without NULLs let the join and the window share one shuffle.
    keyed = df.withColumns({"_key": F.coalesce(F.col(key).cast("string"), F.lit("")),
                            "_block": F.coalesce(block.cast("string"), F.lit(""))})
    sums = keyed.groupBy("_key", "_block").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_key", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_key", "_block").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (keyed.join(before, ["_key", "_block"])
            .withColumn(out, (F.col("_before") + F.sum(value).over(inside)).cast("decimal(38,2)"))
            .select(*df.columns, out))
