"""Ad-hoc SQL over the curated sales table registered in the catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.curated import CURATED_SCHEMA
from ledgerflow.sources.landing import drop_external_table
from ledgerflow.sources.versions import live_version

# A monthly summary over the curated table; the year filter prunes partitions.
MONTHLY_SUMMARY_SQL = """
SELECT year, month, count(*) AS sales, sum(Revenue) AS revenue, sum(Discount_Amount) AS discount,
       count(DISTINCT Customer_ID) AS customers, avg(Is_Weekend) AS weekend_share
FROM {table}
WHERE year IS NOT NULL
GROUP BY year, month
"""


def register_curated_table(spark: SparkSession, curated_dir: str, table: str) -> DataFrame:
    """Register the curated table, as it is after a rebuild, as an external table partitioned by year and month."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", table):
        raise ValueError(f"table name must be letters, digits and underscores: {table!r}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    drop_external_table(spark, table)
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (year, month) LOCATION '{live_version(spark, curated_dir)}'"
    )
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL text against the catalog (Catalyst plans it like any DataFrame query)."""
    return spark.sql(text)
