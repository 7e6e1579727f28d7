"""Exact deduplication of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table

# White space that counts as one space when texts are compared.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def mark_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    content_key: Callable[[Column], Column] = lambda body: F.unhex(F.md5(body)),
) -> DataFrame:
    """One row per document saying which document of its group of equal texts stays.

    Texts are grouped by a 128-bit content key. Grouping also compares the
    bytes of the texts that share a key, so texts whose keys collide stay
    apart; a document then finds its own text's group by key and SHA-256.
    Copies collapse before the shuffle, so a text held by a third of all
    documents moves once per task.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Null and empty
    texts are equal. A row without an id never stays while its group has a row
    with one; in a group without any id ``keep_id`` is null and all rows stay.
    Rows that repeat an id in one group count in its size and share its fate.
    Columns other than the two named are not read.
    """
    bodies = docs.select(F.col(doc_id).alias("doc_id"), normal_text(F.col(text)).alias("body"))
    bodies = bodies.withColumn("content_key", content_key(F.col("body")))
    groups = (
        bodies.groupBy("content_key", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = bodies.select("doc_id", "content_key", F.sha2("body", 256).alias("text_sha256"))
    return members.join(groups, ["content_key", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("keep_id").isNull() | F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies among all ``documents``, compared over whole texts with white space unified."""
    return mark_copies(read_table(spark, tables_dir, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts; all columns pass through.

    The row with the smallest id stays, one without an id only where no row of
    the group has one. Of rows that repeat the smallest id one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    rows = docs.select(F.sha2(normal_text(F.col("text")), 256).alias("content"), order.alias("place"), F.struct("*").alias("row"))
    return rows.groupBy("content").agg(F.min_by("row", "place").alias("row")).select("row.*")
