"""A current-record table kept up to date by merging micro-batches.

The table is Parquet, hash-bucketed by key into ``bucket=N`` folders. Merging
a batch rewrites only the buckets the batch touches: their current rows and
the batch's rows are combined, the row with the highest version wins per key,
and the result is written beside those buckets and takes their place in one step
(see :mod:`ledgerflow.sources.versions`), so a crash loses no rows. The number
of buckets is part of the folder names, so later merges keep it.
Merging is idempotent, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.versions import live_folders, publish_partitions, read_live, remove_superseded
from ledgerflow.workspace import shared_root

DEFAULT_BUCKETS = 64


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _latest(df: DataFrame, key, version: str) -> DataFrame:
    keys = _keys(key)
    values = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), version).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def merge_latest(spark: SparkSession, batch: DataFrame, table_dir: str, key, version: str,
                 buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge ``batch`` into the table: per ``key`` (a column or a list), the row with the highest ``version`` wins.

    The touched bucket numbers (at most ``buckets`` small integers) are
    collected to prune the read of the current table. The buckets replaced stay
    for readers until the next merge.
    """
    shared_root(spark)
    keys = _keys(key)
    current = _table(spark, table_dir)
    stored = current.select("buckets").first() if current is not None else None
    buckets = stored.buckets if stored else buckets
    incoming = _latest(batch, keys, version).withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))).checkpoint()
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    combined = incoming
    if current is not None:
        kept = current.where(F.col("bucket").isin(touched)).drop("buckets")
        combined = kept.unionByName(incoming, allowMissingColumns=True)
    merged = _latest(combined.drop("bucket"), keys, version).withColumn("buckets", F.lit(buckets)).withColumn(
        "bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))
    )
    rows = merged.repartition("bucket").write.partitionBy("buckets", "bucket")
    publish_partitions(spark, table_dir, rows.parquet, levels=2)
    remove_superseded(spark, table_dir, keep=2)


def _table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored table with the columns of all its files; None before the first merge."""
    return read_live(spark.read.option("mergeSchema", "true"), spark, table_dir) if live_folders(spark, table_dir) else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every current record; columns that only some batches had are null elsewhere."""
    return read_live(spark.read.option("mergeSchema", "true"), spark, table_dir).drop("buckets", "bucket")


def run_merge_query(spark: SparkSession, updates: DataFrame, table_dir: str, key: str, version: str,
                    checkpoint_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge every micro-batch of a streaming DataFrame into the table, over everything available."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, table_dir, key, version, buckets)

    query = (
        updates.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_versions(messages: DataFrame) -> DataFrame:
    """Accepted messages with a string Transaction_ID: ID, seq, landing date and finite revenue."""
    from ledgerflow.functions.messages import add_fields, finite, string_value
    from ledgerflow.streaming.ingest import classify

    acc = add_fields(classify(messages).where(F.col("reason").isNull()), "payload", "Transaction_ID variant, Revenue double")
    return acc.select(
        string_value(F.col("fields.Transaction_ID")).alias("Transaction_ID"),
        "seq",
        "landing_date",
        finite("fields.Revenue").alias("Revenue"),
    ).where(F.col("Transaction_ID").isNotNull())
