"""Reading corpus tables, numbering their rows and working on them in batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.workspace import new_folder, shared_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint folder and read it back.

    Spark then plans with the size of the files. A checkpoint keeps the estimate
    of its plan, and estimates of joins multiply: in a loop that joins its last
    result with itself they double in length each round and fill the driver.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked to be joined by shuffling both sides.

    Tables that grow with the corpus stay below Spark's limit for broadcasts up
    to millions of short rows. The driver would hold a copy of each, several times
    larger than its files, and a job of many joins would fill it.
    """
    return df.hint("merge")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def number_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that differs for every row, also where ids repeat or are missing.

    Numbers rise with ``doc_id``; rows without an id come last.
    The rows are written to the cluster's shared checkpoint folder, so that a
    repeated task reads the same numbers again.
    """
    folder = new_folder(docs.sparkSession, "numbered-rows")
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    ordered.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """Apply ``function`` (one Arrow record batch in, an iterator of record batches out) to every batch."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside fold 0, drawn by a hash of their ids.

    The drawn labels are a table of bounded size, so they are sent to every
    task and no text is moved but those drawn.
    """
    drawn = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    drawn = drawn.where(F.col("label").isin(0, 1) & (fold(F.col("labelled_id"), folds) != 0))
    drawn = drawn.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows)
    return docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["labelled_id"]).select(docs["text"], "label")
