"""Readers of the sales tables kept as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted payloads with their landing day (``txn_landed``)."""
    return read_table(spark, tables_dir, "txn_landed")


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales export (``txn_raw``)."""
    return read_table(spark, tables_dir, "txn_raw")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages in arrival order as a consumer receives them (``txn_messages``)."""
    return read_table(spark, tables_dir, "txn_messages")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of CSV exports (``csv_lines``)."""
    return read_table(spark, tables_dir, "csv_lines")
