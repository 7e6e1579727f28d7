"""Ingest: validate messages and land accepted payloads in day folders.

The ingest job is two append-only streaming queries over the same topic, each
with its own checkpoint kept inside the folder it writes:

* ``landed`` - accepted payloads as JSON lines (payload text unchanged, line
  breaks replaced by spaces) under ``year=YYYY/month=MM/day=DD``, the date as
  written in the payload. Late messages land under their own day, however old;
  there is no watermark, so nothing is dropped for lateness.
* ``rejects`` - every refused message with the first reason it fails.

No streaming state is kept: each micro-batch is routed on its own, and the
file sink's commit log makes every message land exactly once, also after a
restart. Writing both outputs from one ``foreachBatch`` would only be
at-least-once, hence two queries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.messages import decode_data, let, route, utf8_text
from ledgerflow.sources.landing import padded_partitions
from ledgerflow.schema import LANDING_PARTITIONS


def classify(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (decoded text), ``reason`` (null when accepted) and ``landing_date``.

    Works on received envelopes (base64 text in ``data``) and on published
    messages (raw bytes in ``value``).

    The columns are unpacked from a list of one struct: Spark does not move a
    filter on them below that step, where it would judge every message twice.
    """
    text = utf8_text("value") if "value" in messages.columns else decode_data("data")

    def judged(payload):
        return let(route(payload), lambda r: F.struct(payload.alias("payload"), r["reason"].alias("reason"), r["landing_date"].alias("landing_date")))

    return messages.select(*messages.columns, F.inline(F.transform(F.array(text), judged)))


def landed_lines(classified: DataFrame, one_file_per_day: bool = False) -> DataFrame:
    """Accepted payloads as one-line JSON text with zero-padded day partition columns.

    Each micro-batch is cut into ranges of equal size over days and lines, so
    that a day with most of the messages is written by several tasks while many
    small days share one. With ``one_file_per_day`` a micro-batch writes one
    file for each day it touches, however large.
    """
    lines = classified.where(F.col("reason").isNull()).select(
        F.regexp_replace("payload", "[\r\n]", " ").alias("value"),
        *padded_partitions("landing_date"),
    )
    if one_file_per_day:
        return lines.repartition(*LANDING_PARTITIONS)
    # Cutting ranges reads the rows twice. Shuffled first, they are judged only once.
    spread = lines.repartition("value").withColumn("_place", F.xxhash64("value"))
    return spread.repartitionByRange(*LANDING_PARTITIONS, "_place").drop("_place")


def rejected(classified: DataFrame) -> DataFrame:
    """Refused messages with their reason."""
    keep = [c for c in ("seq", "shard_id", "arrival_ts", "key") if c in classified.columns]
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason")


@dataclass
class IngestQueries:
    landed: StreamingQuery
    rejects: StreamingQuery

    def await_termination(self) -> None:
        self.landed.awaitTermination()
        self.rejects.awaitTermination()

    def stop(self) -> None:
        self.landed.stop()
        self.rejects.stop()


def start_ingest(
    messages: DataFrame,
    landing_dir: str,
    rejects_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    one_file_per_day: bool = False,
) -> IngestQueries:
    """Start the two ingest queries on a streaming DataFrame of messages.

    With ``available_now`` the queries process everything in the topic, in as
    many micro-batches as the source allows, and stop; otherwise they run with
    ``processing_time`` triggers until stopped.
    """
    classified = classify(messages)

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time or "1 minute")

    landed_q = trigger(
        landed_lines(classified, one_file_per_day)
        .writeStream.format("text")
        .outputMode("append")
        .partitionBy(*LANDING_PARTITIONS)
        .option("checkpointLocation", f"{landing_dir}/_checkpoint")
    ).start(landing_dir)
    rejects_q = trigger(
        rejected(classified)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{rejects_dir}/_checkpoint")
    ).start(rejects_dir)
    return IngestQueries(landed_q, rejects_q)


def run_ingest(messages: DataFrame, landing_dir: str, rejects_dir: str, one_file_per_day: bool = False) -> None:
    """Ingest everything currently in the topic and wait for both queries to finish."""
    queries = start_ingest(messages, landing_dir, rejects_dir, available_now=True, one_file_per_day=one_file_per_day)
    try:
        queries.await_termination()
    except Exception:
        queries.stop()
        raise
