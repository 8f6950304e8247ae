"""All sale and customer feeds in one sales and one customer table.

Sales arrive in a numbered feed, as corrections of it, and in batches whose lines
have no sale ids.  A line is numbered once.  The table of numbered lines keeps its
id, so every later load finds the line under the same id, and lines that arrive
since continue after the highest id in use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import schemas
from tallyspark.functions.dates import month_start
from tallyspark.functions.money import sum_money
from tallyspark.functions.text import clean_code
from tallyspark.operators.contracts import enforce
from tallyspark.operators.merge import loaded_keys
from tallyspark.operators.ranking import row_number_global
from tallyspark.plans import landed as L
from tallyspark.plans.corrections import complete_sales
from tallyspark.plans.customers import merge_deliveries
from tallyspark.sources.tables import append_rows, publish, read_or_empty, recover_publishes, replace_rows

LINE = ["batch_id", "line_no"]
NUMBERED_LINES = T.StructType([schemas.UNNUMBERED_SALES[c] for c in LINE] + schemas.LOADED_SALES.fields)


def lines_path(path: str) -> str:
    """Where the sales table at ``path`` keeps the lines that were numbered for it."""
    return path.rstrip("/") + "__lines"


def merge_customers(spark: SparkSession, customers: DataFrame, deliveries: Sequence[DataFrame], path: str) -> None:
    """Merge the customer master, then each of the ``deliveries``, into the table at ``path``.

    The master has no landing times, so it only adds customers that are not stored yet."""
    undelivered = customers.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    for records in (undelivered, *deliveries):
        merge_deliveries(spark, records, path)


def number_lines(spark: SparkSession, lines: DataFrame, taken: DataFrame, path: str) -> DataFrame:
    """All numbered lines, after those of ``lines`` that are new were given sale ids.

    New lines are numbered by batch and line, without gaps, from the highest id of
    ``taken`` and of the numbered lines on.  Repeated deliveries of a line count once.
    Lines that lack a required value are written to a table of their own."""
    replace_rows(lines.where(f"NOT ({L.COMPLETE})"), L.quarantine_path(path))
    numbered = read_or_empty(spark, path, NUMBERED_LINES)
    highest = taken.select(L.KEY).union(numbered.select(L.KEY)).agg(F.max(L.KEY)).first()[0] or 0
    once = lines.where(L.COMPLETE).groupBy(*LINE).agg(F.max(F.struct(*L.VALUES)).alias("_row"))
    new = once.join(numbered.select(*LINE), LINE, "left_anti").select(*LINE, "_row.*")
    new = row_number_global(new, [F.col(c) for c in LINE], out=L.KEY, start=highest + 1)
    append_rows(new.select(*NUMBERED_LINES.fieldNames()), path)
    return read_or_empty(spark, path, NUMBERED_LINES)


def merge_sales(spark: SparkSession, landed: DataFrame, corrections: DataFrame, lines: DataFrame, path: str) -> None:
    """Replace the sales table at ``path`` by the landed sales, corrected, and the unnumbered lines.

    A correction counts whenever it landed.  Rows that lack a required value are
    written to tables of their own.  The load fails before it writes a sale if the
    feeds use an id that a line was given earlier."""
    recover_publishes(spark, path, L.TARGET_SCHEMA, [L.PARTITION])
    fed = landed.withColumn("corrected", F.lit(False)).unionByName(corrections.withColumn("corrected", F.lit(True)))
    earlier = read_or_empty(spark, lines_path(path), NUMBERED_LINES)
    enforce(loaded_keys(fed, earlier, [L.KEY]), "sale feeds: ids that were given to unnumbered lines")
    numbered = number_lines(spark, lines, fed, lines_path(path))
    sales = complete_sales(fed, L.quarantine_path(path), ["corrected", "landed_at"])
    sales = L.with_partition(sales.unionByName(numbered.select(*L.COLUMNS)))
    publish(sales.hint("rebalance", L.PARTITION), path, L.TARGET_SCHEMA, [L.PARTITION])


def revenue_by_channel(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``revenue``, ``sale_count`` and distinct ``buyers`` for each month and channel.

    Sales of unknown customers count under the NULL channel.  Sales are summed by
    customer and month before they meet the customers, so a busy customer is one row
    a month there, and buyers are counted without a second grouping."""
    by_customer = sales.groupBy("customer_id", month_start("sale_date").alias("month")).agg(
        sum_money("amount").alias("revenue"), F.count(F.lit(1)).alias("sale_count"))
    channels = customers.select("customer_id", clean_code("channel").alias("channel"))
    return by_customer.join(channels, "customer_id", "left").groupBy("month", "channel").agg(
        F.sum("revenue").cast(schemas.SUM_MONEY).alias("revenue"), F.sum("sale_count").alias("sale_count"), F.count("customer_id").alias("buyers"))
