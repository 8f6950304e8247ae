"""Input tables of the jobs, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas
from tallyspark.sources.tables import read_table, source_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_path(data_dir, name), schemas.SCHEMAS[name])


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_sales")


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_customers")


def landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landed_sales")


def load_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "load_control")


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_sales")


def customer_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "customer_arrivals")


def unnumbered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "unnumbered_sales")
