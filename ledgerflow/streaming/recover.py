"""Recovery: repair refused messages that still hold sales records, and land those.

Two faults are repaired. A message that is a list of objects stands for each of
them. An object without a ``Transaction_Date`` takes it from its only field of
that name in other letter case, which is renamed. All other fields are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import routing_date
from ledgerflow.functions.messages import json_items, let, number_value, string_value
from ledgerflow.schema import LANDING_PARTITIONS
from ledgerflow.sources.landing import padded_partitions
from ledgerflow.streaming.ingest import classify

DATE = "Transaction_Date"


def _repaired(fields: Column, item: Column) -> Column:
    """A JSON object's fields as a record to land; its date is null where it can't be repaired."""
    written = fields[DATE]
    missing = written.isNull() | F.is_variant_null(written) | F.coalesce(string_value(written) == "", F.lit(False))
    others = F.filter(F.map_keys(fields), lambda name: (F.lower(name) == DATE.lower()) & (name != DATE))
    name = F.when(~missing, F.lit(DATE)).when(F.size(others) == 1, F.get(others, F.lit(0)))

    def record(source):
        kept = F.map_filter(fields, lambda name, _: (name != source) & (name != DATE))
        return F.struct(
            item.alias("item"),
            string_value(fields["Transaction_ID"]).alias("Transaction_ID"),
            number_value(fields["Revenue"]).alias("Revenue"),
            routing_date(string_value(fields[source])).alias("landing_date"),
            F.to_json(F.map_concat(kept, F.create_map(F.lit(DATE), fields[source]))).alias("record"),
        )

    return let(name, record)


def recovered(messages: DataFrame) -> DataFrame:
    """Every refused message with the records repaired from it.

    One row per record: ``seq, key, reason, item, Transaction_ID, Revenue,
    landing_date, record``, where ``item`` is its place in the message's list, 1
    outside lists, and ``record`` the JSON text to land. A message beyond repair
    has one row without an item. An object that repeats a field name is beyond
    repair, as it is unclear which one counts.
    """
    refused = classify(messages).where(F.col("reason").isNotNull())
    found = F.transform(json_items("payload"), lambda fields, at: F.when(fields.isNotNull(), _repaired(fields, at + 1)))
    records = F.filter(found, lambda r: r["landing_date"].isNotNull())
    rows = refused.select("seq", "key", "reason", F.explode_outer(records).alias("r"))
    return rows.select("seq", "key", "reason", "r.*")


def run_recovery(messages: DataFrame, landing_dir: str, repairs_dir: str) -> None:
    """Land the records repaired from a stream of messages, and list what became of each refused message.

    ``landing_dir`` is a landing zone of its own, laid out like that of ingest.
    ``repairs_dir`` receives the rows of :func:`recovered`; those without an item
    stay refused. Both keep their own checkpoint, so each message counts once
    however often the job runs.
    """
    rows = recovered(messages)
    lines = rows.where(F.col("item").isNotNull()).select(F.col("record").alias("value"), *padded_partitions("landing_date"))
    lines = lines.repartitionByRange(*LANDING_PARTITIONS, F.xxhash64("value"))
    sinks = (
        (lines.writeStream.format("text").partitionBy(*LANDING_PARTITIONS), landing_dir),
        (rows.drop("record").writeStream.format("parquet"), repairs_dir),
    )
    queries = [sink.option("checkpointLocation", f"{folder}/_checkpoint").trigger(availableNow=True).start(folder) for sink, folder in sinks]
    for query in queries:
        query.awaitTermination()
