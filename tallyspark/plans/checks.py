"""Contract checks of the raw and landed tables, as violation reports.

A report has one row per violation: (rule, column_name, <key>, n_rows).  The
full refreshes run them on request and then refuse to write when a report is
not empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.contracts import violation_report


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """Violations of ``table``'s declared contract (key, required columns,
    text limits), keyed by the table's key column."""
    contract = schemas.CONTRACTS[table]
    key = contract.key[0]
    r = violation_report(df, key, required=contract.required, limits=contract.max_length)
    return r.select("rule", "column_name", F.col("key").alias(key), "n_rows")


def validate_landed_sales(landed: DataFrame) -> DataFrame:
    """Repeated sale ids and NULL required values of the landed feed."""
    return validate_table(landed, "landed_sales")


def validate_raw_sales(raw_sales: DataFrame) -> DataFrame:
    """Repeated sale ids, NULL sale times and over-long products of the raw sales."""
    return validate_table(raw_sales, "raw_sales")


# Expected-result SQL (DuckDB) for the two violation reports.
VALIDATE_LANDED_SALES_SQL = """
SELECT 'duplicate_key' AS rule, 'sale_id' AS column_name, sale_id, count(*) AS n_rows
FROM landed_sales GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'null_value', c, sale_id, count(*) FROM (
  SELECT sale_id, unnest(list_filter([
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN product_id IS NULL THEN 'product_id' END,
      CASE WHEN sale_date IS NULL THEN 'sale_date' END,
      CASE WHEN amount IS NULL THEN 'amount' END], lambda x: x IS NOT NULL)) AS c
  FROM landed_sales) GROUP BY c, sale_id
"""

VALIDATE_RAW_SALES_SQL = """
SELECT 'duplicate_key' AS rule, 'sale_id' AS column_name, sale_id, count(*) AS n_rows
FROM raw_sales GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT 'null_value', 'sold_at', sale_id, count(*) FROM raw_sales
WHERE sold_at IS NULL GROUP BY sale_id
UNION ALL
SELECT 'too_long', 'product', sale_id, count(*) FROM raw_sales
WHERE length(rtrim(product, ' ')) > 100 GROUP BY sale_id
"""
