"""Operators that prepare text for language-model training.

Each module holds one operator.  Operators take DataFrames and return
DataFrames; the functions named after a job take ``(spark, data_dir)``, read
``<data_dir>/documents.parquet`` (or ``embeddings.parquet``) and apply the
operator to the whole table.
"""
