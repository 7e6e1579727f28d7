"""Deal documents to shards of equal weight by vector bin packing.

A document weighs bytes, tokens and rows. Documents of equal text form a group
and stay together. Each group goes to the shard where the dot product of its
weights with the shard's residual capacities is highest, so a group heavy in
tokens goes where tokens are short; heavy groups are placed first.

Heavy groups, of which there can only be a fixed number, are placed by the
driver, and one that outweighs a whole shard is cut into a piece for each
shard. All others are placed by many tasks at once, each filling its part of
what the heavy ones left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import cut_lineage, read_table
from ledgerflow.workspace import new_folder, shuffle_partitions

WEIGHTS = ("bytes", "tokens", "rows")
# A group is heavy from this part of a shard's capacity in any weight, so there are at most 3 x 64 for each shard.
HEAVY_PART = 64
# Light groups that one task places; the more of them, the closer each task fills its part.
TASK_GROUPS = 1 << 16


def place_groups(weights: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """The shard of each group, in the order given; ``residual`` (shards x weights) is reduced in place.

    Only shards with enough bytes left are considered, so that bytes end even.
    Tokens or rows that are used up count as 0. A group that fits nowhere goes
    where most bytes are left.
    """
    shards = np.empty(len(weights), np.int32)
    for k, weight in enumerate(weights):
        fits = residual[:, 0] >= weight[0]
        gain = np.where(fits, np.maximum(residual, 0) @ weight, -1.0)
        shards[k] = best = int(np.argmax(gain if fits.any() else residual[:, 0]))
        residual[best] -= weight
    return shards


def _facts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The weights and content key of each document, written to the cluster's shared checkpoint folder."""
    body = F.coalesce(F.col(text), F.lit(""))
    folder = new_folder(docs.sparkSession, "document-weights")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.unhex(F.md5(body)).alias("content"),
        (F.octet_length(body) + 1).cast("long").alias("bytes"),
        F.size(F.split(body, r"[\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def assign_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes and 1 for its end; ``slot`` is the
    document's place in its shard, from 0 without gaps. Bytes, tokens and rows
    are spread evenly together. Null and empty texts are equal; rows that
    repeat an id, or lack one, each get a place. An empty table gives no rows,
    and other columns are not read.
    """
    spark = docs.sparkSession
    facts = _facts(docs, doc_id, text)
    totals = np.array([float(x or 1) for x in facts.agg(F.sum("bytes"), F.sum("tokens"), F.count(F.lit(1))).first()])
    groups = facts.groupBy("content").agg(F.count(F.lit(1)).alias("rows"), *(F.sum(c).alias(c) for c in ("bytes", "tokens")))
    # A group's weight in shards, by what it has most of.
    load = F.greatest(*(F.col(c) * (shards / total) for c, total in zip(WEIGHTS, totals.tolist(), strict=True)))
    groups = cut_lineage(groups.select("content", *WEIGHTS, load.alias("load")))

    heavy = F.broadcast(groups.where(F.col("load") * HEAVY_PART >= 1).select("content", F.when(F.col("load") > 1, shards).otherwise(1).alias("pieces")))
    parted = facts.join(heavy, "content", "left").withColumn("piece", F.pmod("row", "pieces"))
    pieces = parted.where("pieces is not null").groupBy("content", "piece").agg(F.sum("bytes"), F.sum("tokens"), F.count(F.lit(1))).collect()
    residual = np.full((shards, len(WEIGHTS)), 1 / shards)
    weights = np.array([row[2:] for row in pieces], float).reshape(-1, len(WEIGHTS)) / totals
    order = sorted(range(len(pieces)), key=lambda k: (-weights[k].max(), pieces[k].content, pieces[k].piece))
    chosen = place_groups(weights[order], residual).tolist()
    placed = spark.createDataFrame(
        [(bytes(pieces[k].content), pieces[k].piece, shard) for k, shard in zip(order, chosen, strict=True)], "content binary, piece long, shard int"
    )

    tasks = groups.count() // TASK_GROUPS + 1

    def place(batches):
        left = residual / tasks
        for batch in batches:
            weights = np.column_stack([batch[c].to_numpy() for c in WEIGHTS]) / totals
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(place_groups(weights, left))], ["content", "shard"])

    light = groups.where(F.col("load") * HEAVY_PART < 1).repartition(tasks, "content").sortWithinPartitions(F.desc("load"), "content")
    light = light.select("content", *WEIGHTS).mapInArrow(place, "content binary, shard int")
    columns = ["row", "doc_id", "bytes", "text_crc32", "shard"]
    rows = parted.where("pieces is not null").join(F.broadcast(placed), ["content", "piece"]).select(*columns)
    rows = cut_lineage(rows.union(parted.where("pieces is null").join(light, "content").select(*columns)))

    # Slots count through the parts of a shard, so that no task numbers a whole shard.
    part = F.pmod(F.xxhash64("row"), F.lit(shuffle_partitions(spark))).alias("part")
    sizes = rows.groupBy("shard", part).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("shard", "part", before.alias("start")))
    place_in_part = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.select("*", part).withColumn("at", place_in_part).join(starts, ["shard", "part"]).select(
        "doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of near equal bytes."""
    dealt = assign_shards(read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
