"""The curated sales table: Parquet partitioned by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schema import CURATED_PARTITIONS
from ledgerflow.sources.versions import live_folders, publish_partitions, publish_version, read_live

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Product_ID", T.StringType()),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Revenue", T.DoubleType()),
        T.StructField("Discount_Applied", T.DoubleType()),
        T.StructField("Payment_Method", T.StringType()),
        T.StructField("Ship_City", T.StringType()),
        T.StructField("Transaction_Date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("Discount_Amount", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("Day_of_Week", T.IntegerType()),
        T.StructField("Is_Weekend", T.IntegerType()),
    ]
)


def write_curated(df: DataFrame, path: str) -> None:
    """Write curated rows to a new folder as Parquet partitioned by year and month.

    Rows without a date go to the null partition. The ``rebalance`` hint lets
    adaptive execution split a large month over several writers while keeping
    each month's files together.
    """
    df.hint("rebalance", *CURATED_PARTITIONS).write.partitionBy(*CURATED_PARTITIONS).parquet(path)


def replace_curated(spark: SparkSession, df: DataFrame, table_dir: str) -> None:
    """Make ``df`` all that the versioned curated table holds."""
    publish_version(spark, table_dir, lambda folder: write_curated(df, folder))


def put_months(spark: SparkSession, df: DataFrame, table_dir: str, append: bool = False) -> bool:
    """Replace the months that ``df`` holds in the versioned curated table, or add to them; other months stay."""
    return publish_partitions(spark, table_dir, lambda folder: write_curated(df, folder), len(CURATED_PARTITIONS), append)


def read_all(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every column of a versioned curated table, or of a folder that :func:`write_curated` wrote."""
    reader = spark.read.schema(schema) if schema else spark.read
    return read_live(reader, spark, path) if live_folders(spark, path) else reader.parquet(path)


def read_curated(spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA) -> DataFrame:
    """The curated table with its columns in the order of ``schema``, which may name further columns."""
    return read_all(spark, path, schema).select(*schema.names)


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows and data files of each year and month partition, to size writers and spot months of small files."""
    files = read_all(spark, path, CURATED_SCHEMA).groupBy("year", "month", "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy("year", "month").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def compare_months(live: DataFrame, new: DataFrame) -> DataFrame:
    """How a new curated table differs from the live one, per year and month.

    ``added`` and ``removed`` are rows that only one of the two has, compared
    over all columns with copies counted. Copies collapse before the shuffle.
    """
    columns = live.columns
    both = live.withColumn("_live", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(new.select(*columns, F.lit(0).alias("_live"), F.lit(1).alias("_new")))
    rows = both.groupBy(*columns).agg(F.sum("_live").alias("_live"), F.sum("_new").alias("_new"))
    more = F.col("_new") - F.col("_live")
    return rows.groupBy(*CURATED_PARTITIONS).agg(
        F.sum("_live").alias("live_rows"),
        F.sum("_new").alias("new_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
        F.sum(F.col("_live") * F.col("Revenue")).alias("live_revenue"),
        F.sum(F.col("_new") * F.col("Revenue")).alias("new_revenue"),
    )


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of the curated table; the partition filter prunes every other month's folder."""
    return read_curated(spark, path).where((F.col("year") == year) & (F.col("month") == month))
