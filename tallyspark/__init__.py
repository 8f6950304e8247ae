"""tallyspark: sales analytics and incremental table loading on Apache Spark.

The package cleans raw customer and sales tables, builds monthly revenue
models and top-customer marts, and keeps daily rollups and row-level sales
tables current through full refreshes, watermark-driven appends and upserts
that tolerate late data.  Everything is expressed with the DataFrame, Spark
SQL and Structured Streaming APIs over Parquet tables, with exact decimal
arithmetic for money.

Layout:
  functions/  column expressions (text cleaning, dates, money)
  sources/    reading tables with declared schemas, staged writes, JDBC
  operators/  reusable relational building blocks (ranking, merges, checks)
  plans/      the models, reports and load procedures
  streaming/  the streaming variants of the loads
  jobs/       ready-to-run jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"
