"""Column expressions used by the models; all are built-in Spark functions."""

from tallyspark.functions.dates import month_start, to_day
from tallyspark.functions.money import exact_product, line_amount, ratio_to_cents, sum_money
from tallyspark.functions.text import (
    clean_code,
    split_keep_empty,
    text_length,
    title_case,
)

__all__ = [
    "month_start", "to_day",
    "exact_product", "line_amount", "ratio_to_cents", "sum_money",
    "clean_code", "split_keep_empty",
    "text_length", "title_case",
]
