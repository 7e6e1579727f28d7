"""ETL: curate the landing zone into the year/month partitioned Parquet table.

The curated table is versioned (see :mod:`ledgerflow.sources.versions`): each job
writes new files and switches to them, and a failed job changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.operators.curation import curate
from ledgerflow.schema import LANDING_PARTITIONS, TXN_SCHEMA
from ledgerflow.functions.rows import row_digest
from ledgerflow.sources.curated import compare_months, partition_sizes, put_months, read_all, read_curated, read_month, replace_curated, write_curated
from ledgerflow.sources.landing import landed_records, landed_schema, read_landed_records, register_landing_table
from ledgerflow.sources.tables import landed
from ledgerflow.sources.versions import live_folders, live_version, publish_version
from ledgerflow.workspace import new_folder, shared_root

# The column that holds the digest of a curated row's landed record.
SOURCE = "_source"


def rebuild_curated(
    spark: SparkSession, landing_dir: str, curated_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Register the landing zone as a catalog table, curate all of it, and overwrite the curated table.

    Every field that a landed record carries reaches the curated table; fields
    beyond the usual ones may be missing. They are found by reading the zone
    once more, unless ``schema`` names the fields to read. Anything the curated
    table held before is replaced. Returns the table as read back.
    """
    schema = schema or landed_schema(spark, landing_dir)
    further = [name for name in schema.names if name not in TXN_SCHEMA.names]
    register_landing_table(spark, landing_dir, table, schema)
    return write_curated_full(spark, read_landed_records(spark, landing_dir, schema), curated_dir, further)


def rebuild_from_table(spark: SparkSession, table: str, curated_dir: str) -> DataFrame:
    """Curate every row of an existing catalog table, such as ``sales.landed``, and overwrite the curated table.

    The source table is only read. All its columns are kept.
    """
    return write_curated_full(spark, spark.table(table), curated_dir)


def checked_rebuild(spark: SparkSession, landed: DataFrame, curated_table: str) -> DataFrame:
    """Curate ``landed`` beside the live table, and make it live only if no month loses a row.

    ``curated_table`` is a versioned table (see :mod:`ledgerflow.sources.versions`).
    Returns the comparison of both, one row per year and month.
    """
    shared_root(spark)
    live = read_curated(spark, live_version(spark, curated_table))
    found = []

    def write(folder):
        write_curated(curate(landed), folder)
        found.append(compare_months(live, read_curated(spark, folder)).checkpoint())
        return found[0].where("removed > 0").isEmpty()

    publish_version(spark, curated_table, write)
    return found[0]


def update_curated(spark: SparkSession, landing_dir: str, curated_table: str) -> DataFrame:
    """Add what landed since the last run to the curated table, and return the table.

    Files are taken once each, as a stream whose checkpoint lies in the table's
    folder, so the cost follows the new files. Each curated row keeps a digest
    of the landed record it came from; a record that landed again, in whatever
    run, is found by it among the months that the new files touch and adds
    nothing. The result is that of a full rebuild, and files written before stay
    as they are. The zone may only grow, and the table is kept by this job alone.
    """
    shared_root(spark)

    def add(batch: DataFrame, batch_id: int) -> None:
        landed = landed_records(batch.select(F.col("value").alias("payload"), *LANDING_PARTITIONS))
        rows = curate(landed.withColumn(SOURCE, row_digest(landed))).checkpoint()
        if live_folders(spark, curated_table):
            held = read_all(spark, curated_table)
            if SOURCE not in held.columns:
                raise ValueError(f"{curated_table} was written by another job; name a new table")
            month = F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))
            months = [row[0] for row in rows.select(month).distinct().collect()]
            rows = rows.join(held.where(month.isin(months)).select(SOURCE), SOURCE, "left_anti")
        put_months(spark, rows, curated_table, append=True)

    stream = spark.readStream.text(landing_dir).writeStream.foreachBatch(add)
    stream.option("checkpointLocation", f"{curated_table}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return read_curated(spark, curated_table)


def refresh_months(spark: SparkSession, landed: DataFrame, curated_dir: str) -> DataFrame:
    """Curate new landed records and replace only the (year, month) partitions they hold."""
    put_months(spark, curate(landed), curated_dir)
    return read_curated(spark, curated_dir)


def curated_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the curated table from the landed records in a fresh folder and measure its partitions."""
    folder = new_folder(spark, "curated")
    write_curated_full(spark, landed(spark, tables_dir), folder)
    return partition_sizes(spark, folder)


def month_sales(spark: SparkSession, curated_dir: str, year: int, month: int) -> DataFrame:
    """The sales of one month, read from that month's partition only."""
    return read_month(spark, curated_dir, year, month).select(
        "Transaction_ID", "Customer_ID", "Transaction_Date", "Revenue", "Discount_Applied", "day"
    )


def write_curated_full(spark: SparkSession, landed: DataFrame, curated_dir: str, optional: Collection[str] = ()) -> DataFrame:
    """Curate landed records and replace the whole curated table with them; ``optional`` columns may be missing."""
    rows = curate(landed, optional=optional)
    replace_curated(spark, rows, curated_dir)
    return read_curated(spark, curated_dir, rows.schema)
