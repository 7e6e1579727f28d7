"""Continuously updated aggregates over the message stream.

Each aggregate is a stateful streaming query in update mode. Every
micro-batch's updated rows are merged by ``foreachBatch`` into a current-result
table (see :mod:`ledgerflow.streaming.current`): per key, the row of the
latest batch wins, so the table holds one row per key and a replayed batch
changes nothing (:func:`current_rows` reads it). Nothing is dropped for lateness: these
aggregates keep no watermark, so a late message updates its old day.

:func:`hourly_revenue_windows` is the exception: an event-time window closed
by a watermark, in append mode, which drops messages that arrive after their
window has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_instant, event_time, wall_clock
from ledgerflow.functions.messages import add_fields, date_text, finite, finite_double
from ledgerflow.streaming.current import merge_latest, read_current
from ledgerflow.streaming.ingest import classify
from ledgerflow.workspace import state_partitions


def _accepted(messages: DataFrame) -> DataFrame:
    return classify(messages).where(F.col("reason").isNull())


def _purchases(messages: DataFrame) -> DataFrame:
    return add_fields(_accepted(messages), "payload", "Customer_ID bigint, Revenue double")


def daily_revenue(messages: DataFrame) -> DataFrame:
    """Per landing day: accepted messages (resends counted) and the sum of finite payload revenue."""
    acc = _accepted(messages)
    return acc.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(finite_double("payload", "Revenue")), F.lit(0.0)).alias("revenue"),
    )


def late_counts(messages: DataFrame) -> DataFrame:
    """Per arrival day: accepted messages, those landing on an earlier day, and the largest delay in days."""
    acc = _accepted(messages).withColumn("arrival_date", F.to_date("arrival_ts"))
    late_days = F.datediff("arrival_date", "landing_date")
    return acc.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(late_days > 0, 1)).alias("late"),
        F.coalesce(F.max(F.when(late_days > 0, late_days)), F.lit(0)).alias("max_days_late"),
    )


def reject_counts(messages: DataFrame) -> DataFrame:
    """Per arrival day and reason: refused messages."""
    refused = classify(messages).where(F.col("reason").isNotNull())
    return refused.groupBy(F.to_date("arrival_ts").alias("arrival_date"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def message_fingerprint() -> F.Column:
    """SHA-256 of a message's key and data: equal for a resend, different for a revision."""
    return F.sha2(F.to_json(F.struct(F.col("key"), F.col("data"))), 256)


def first_copies(messages: DataFrame) -> DataFrame:
    """Per distinct (key, data): the first copy's seq, key and arrival time.

    Kept as a min-by-seq aggregate rather than ``dropDuplicates`` so that when
    a message and its resend fall in one micro-batch, the lower seq wins.
    State holds one fingerprint per distinct message, however late a resend comes.
    """
    return messages.groupBy(message_fingerprint().alias("fingerprint")).agg(
        F.min("seq").alias("seq"),
        F.min_by("key", "seq").alias("key"),
        F.min_by("arrival_ts", "seq").alias("arrival_ts"),
    )


def customer_totals(messages: DataFrame) -> DataFrame:
    """Per integer payload Customer_ID: purchases and finite revenue, resends ignored.

    A resend carries the same payload as its original, so keeping any one copy
    of each fingerprint gives the same totals.
    """
    bought = _purchases(messages).select(message_fingerprint().alias("fingerprint"), "fields.Customer_ID", finite("fields.Revenue").alias("Revenue"))
    return bought.where(F.col("Customer_ID").isNotNull()).dropDuplicates(["fingerprint"]).groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("Revenue"), F.lit(0.0)).alias("revenue"),
    )


def spending_profiles(landed: DataFrame, least_values: int = 10) -> DataFrame:
    """``Customer_ID, mean_revenue, std_revenue`` of customers with enough purchases, not all of one amount."""
    amounts = landed.distinct().where(F.col("Customer_ID").isNotNull() & F.col("Revenue").isNotNull() & ~F.isnan("Revenue"))
    profiles = amounts.groupBy("Customer_ID").agg(
        F.avg("Revenue").alias("mean_revenue"),
        F.stddev_pop("Revenue").alias("std_revenue"),
        ((F.count("Revenue") >= least_values) & (F.min("Revenue") < F.max("Revenue"))).alias("telling"),
    )
    return profiles.where("telling").drop("telling")


def unusual_purchases(messages: DataFrame, profiles: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Accepted purchases far above what their customer usually spends, resends ignored.

    ``profiles`` is a table (see :func:`spending_profiles`) that the stream is joined with. Only what
    is found is kept as state, one row for each distinct message.
    """
    bought = _purchases(messages).select("seq", message_fingerprint().alias("fingerprint"), "fields.Customer_ID", finite("fields.Revenue").alias("Revenue"))
    found = bought.join(profiles, "Customer_ID").where(F.col("Revenue") > F.col("mean_revenue") + deviations * F.col("std_revenue"))
    values = ["Customer_ID", "Revenue", "mean_revenue", "std_revenue"]
    return found.groupBy("fingerprint").agg(F.min("seq").alias("seq"), *(F.first(c).alias(c) for c in values))


def run_update_query(aggregate: DataFrame, out_dir: str, keys: list[str], available_now: bool = True,
                     processing_time: str | None = None):
    """Run an update-mode aggregate, merging each batch's changed rows into ``out_dir/table`` by ``keys``."""
    spark = aggregate.sparkSession

    def merge_changes(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch.withColumn("_batch", F.lit(batch_id)), f"{out_dir}/table", keys, "_batch")

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(merge_changes)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    with state_partitions(spark):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current result: one row per key, with the aggregate's own columns."""
    return read_current(spark, f"{out_dir}/table").drop("_batch")


def hourly_revenue_windows(messages: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly event-time windows of accepted messages, closed by a watermark of ``lateness``.

    The event time is the payload's time as written (midnight for a date
    alone). A window is emitted once the watermark passes its end; messages
    arriving for an already closed window are dropped.
    """
    acc = _accepted(messages)
    when = F.coalesce(event_time(date_text("payload")), F.col("landing_date").cast("timestamp_ntz"))
    timed = acc.withColumn("event_ts", as_instant(when)).withWatermark("event_ts", lateness)
    return timed.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(finite_double("payload", "Revenue")), F.lit(0.0)).alias("revenue"),
    ).select(
        wall_clock("w.start").alias("window_start"),
        wall_clock("w.end").alias("window_end"),
        "messages",
        "revenue",
    )


def run_append_query(frame: DataFrame, out_dir: str) -> None:
    """Run an append-mode query to a Parquet folder over everything available, then stop."""
    writer = frame.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoint")
    with state_partitions(frame.sparkSession):
        query = writer.trigger(availableNow=True).start(out_dir)
    query.awaitTermination()
