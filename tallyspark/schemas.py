"""Declared schemas of every table the jobs read or write.

Parquet stores neither keys nor NOT NULL constraints, so each table is read
with its declared schema (never inferred) and its contract (key, required
columns, text limits) is checked by ``operators.contracts`` before a load
changes a target.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
LINE_AMOUNT = T.DecimalType(14, 2)
DAY_TOTAL = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("signup_ts", T.TimestampNTZType()),
    ("channel", T.StringType()),
)

RAW_SALES = _schema(
    ("sale_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("sold_at", T.TimestampNTZType()),
    ("product", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("ingested_at", T.TimestampNTZType()),
)

LANDED_SALES = _schema(
    ("sale_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("sale_date", T.DateType()),
    ("amount", MONEY),
    ("landed_at", T.TimestampNTZType()),
)

LOADED_SALES = _schema(
    ("sale_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("sale_date", T.DateType()),
    ("amount", MONEY),
)

CUSTOMER_ARRIVALS = _schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("signup_ts", T.TimestampNTZType()),
    ("channel", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
)

CHANNEL_SALES = _schema(
    ("sale_date", T.DateType()),
    ("channel", T.StringType()),
    ("total_amount", DAY_TOTAL),
    ("sale_count", T.LongType()),
    ("last_loaded_at", T.TimestampNTZType()),
)

UNNUMBERED_SALES = _schema(
    ("batch_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("sale_date", T.DateType()),
    ("amount", MONEY),
    ("received_at", T.TimestampNTZType()),
)

LOAD_CONTROL = _schema(
    ("pipeline", T.StringType()),
    ("last_loaded_date", T.DateType()),
    ("updated_at", T.TimestampNTZType()),
)

DAILY_SALES = _schema(
    ("sale_date", T.DateType()),
    ("total_amount", DAY_TOTAL),
    ("sale_count", T.LongType()),
    ("last_loaded_at", T.TimestampNTZType()),
)


@dataclass(frozen=True)
class Contract:
    """What a table promises: its key, its required columns and text limits."""

    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


# Declared text limits (characters after trailing spaces are removed).
NAME_LIMIT = 100
CHANNEL_LIMIT = 50
PRODUCT_LIMIT = 100
PIPELINE_LIMIT = 128

CONTRACTS: dict[str, Contract] = {
    "raw_customers": Contract(("customer_id",), ("customer_id",),
                              {"name": NAME_LIMIT, "channel": CHANNEL_LIMIT}),
    "raw_sales": Contract(("sale_id",), ("sale_id", "sold_at"),
                          {"product": PRODUCT_LIMIT}),
    "landed_sales": Contract(("sale_id",),
                             ("sale_id", "customer_id", "product_id", "sale_date", "amount")),
    "loaded_sales": Contract(("sale_id",),
                             ("sale_id", "customer_id", "product_id", "sale_date", "amount")),
    "daily_sales": Contract(("sale_date",),
                            ("sale_date", "total_amount", "sale_count", "last_loaded_at")),
    "load_control": Contract(("pipeline",), ("pipeline", "updated_at"),
                             {"pipeline": PIPELINE_LIMIT}),
    "customer_arrivals": Contract(("customer_id",), ("customer_id",)),
}

SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_sales": RAW_SALES,
    "landed_sales": LANDED_SALES,
    "loaded_sales": LOADED_SALES,
    "customer_arrivals": CUSTOMER_ARRIVALS,
    "customer_changes": CUSTOMER_ARRIVALS,
    "sale_corrections": LANDED_SALES,
    "unnumbered_sales": UNNUMBERED_SALES,
    "load_control": LOAD_CONTROL,
    "daily_sales": DAILY_SALES,
}
