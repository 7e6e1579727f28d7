"""A message topic kept as a folder of Parquet files.

Publishing appends files; a streaming reader picks up new files in order of
arrival, ``max_files_per_trigger`` at a time. The same reader works for a
topic of published messages (``key``, ``value`` bytes) and for a topic of
received envelopes (``seq``, ``shard_id``, ``arrival_ts``, ``key``, base64 ``data``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def append_to_topic(messages: DataFrame, topic_dir: str) -> None:
    """Append messages to the topic folder as new Parquet files."""
    messages.write.mode("append").parquet(topic_dir)


def read_topic(spark: SparkSession, topic_dir: str, schema: T.StructType) -> DataFrame:
    """All messages currently in the topic (batch)."""
    return spark.read.schema(schema).parquet(topic_dir)


def read_topic_stream(
    spark: SparkSession, topic_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream; each micro-batch takes the next files in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic_dir)
