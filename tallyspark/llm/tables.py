"""Shared table helpers of the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.workspace import new_run_dir

#: Words are runs of anything but space and the control characters 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate once to the shared folder and read it back.

    Cuts lineage, so a lost executor never repeats the work above it, and
    gives later plans a table of known size.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null and blank texts."""
    trimmed = F.regexp_replace(text, rf"^{SPACES}|{SPACES}$", "")
    words = F.size(F.split(trimmed, SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(words).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text falls in one of ``folds`` parts; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
