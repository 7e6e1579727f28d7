"""Erase customers from the landing zone and the curated table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.messages import integer_field
from ledgerflow.schema import CURATED_PARTITIONS
from ledgerflow.sources.curated import read_all
from ledgerflow.sources.landing import read_padded_lines, write_lines
from ledgerflow.sources.versions import live_version, publish_version, remove_superseded


def _erase(spark: SparkSession, table_dir: str, rows: DataFrame, customer: Column, requests: DataFrame, write: Callable[[DataFrame, str], None]) -> list[str]:
    ids = requests.select(F.col("Customer_ID").cast("long").alias("_requested")).distinct()
    if not rows.join(ids, customer == F.col("_requested"), "left_semi").isEmpty():
        kept = rows.join(ids, customer == F.col("_requested"), "left_anti")
        publish_version(spark, table_dir, lambda folder: write(kept, folder))
    # Also after an earlier attempt that stopped between the two steps.
    return remove_superseded(spark, table_dir)


def erase_customers(spark: SparkSession, requests: DataFrame, landing_table: str, curated_table: str) -> list[str]:
    """Remove every row of the customers in ``requests.Customer_ID`` from both tables.

    Both are versioned tables (see :mod:`ledgerflow.sources.versions`): the
    landing zone's JSON lines by day and the curated rows by month. Each is
    rewritten without these customers and switched over; then its older files
    are removed, so far as this same process wrote them. Returns the older
    folders of earlier runs, which may still hold the customers: the erasure is
    complete once whoever runs the tables has removed these too. A failure
    loses no rows, and running the job again completes it. Rows without a
    customer stay; kept lines are not re-encoded. As every run rewrites the
    tables that hold any requested customer, collect requests and run it once for many.
    """
    lines = read_padded_lines(spark, live_version(spark, landing_table))

    def write_rows(kept, folder):
        kept.hint("rebalance", *CURATED_PARTITIONS).write.partitionBy(*CURATED_PARTITIONS).parquet(folder)

    landed = _erase(spark, landing_table, lines, integer_field("value", "Customer_ID"), requests, write_lines)
    rows = read_all(spark, curated_table)
    return landed + _erase(spark, curated_table, rows, F.col("Customer_ID"), requests, write_rows)
