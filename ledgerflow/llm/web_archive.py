"""Metadata and plain-text records derived from archived web responses (WARC).

For each response record two records are made: a ``metadata`` record with the
page's title, language and links, and a ``conversion`` record with its text.
Both name the response they come from and keep its address, date and digest.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import map_batches

# An unclosed comment, script or style hides the rest of the page.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)')", re.I)
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")


def page_text(page: str) -> str:
    """The text a reader sees, one block of the page a line."""
    shown = TAG.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page)))
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(shown))).strip()


def page_fields(page: str) -> str:
    """Title, language and links of a page as ``name: value`` lines."""
    shown = HIDDEN.sub(" ", page)
    fields = [("title", m[1]) for m in TITLE.finditer(shown)][:1] + [("language", m[1]) for m in LANGUAGE.finditer(shown)][:1]
    fields += [("outlink", a or b) for a, b in LINK.findall(shown)]
    return "".join(f"{name}: {' '.join(html.unescape(value).split())}\r\n" for name, value in fields)


def derived_id(record_id: Column, kind: str) -> Column:
    """A record id that depends only on the source record and the kind of derivative, so a repeated run gives the same."""
    digest = F.md5(F.concat(record_id, F.lit(f"#{kind}")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def digest(block: Column) -> Column:
    """A labelled digest of a record's block."""
    return F.concat(F.lit("sha1:"), F.sha1(block))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response: ``record_id, warc_type, refers_to, target_uri, headers, block``.

    ``responses`` has ``record_id, target_uri, date, http_headers`` (a map) and
    ``body``. ``headers`` holds the WARC header fields in a map; the source's
    HTTP headers follow under their own names with ``Source-`` before them,
    and the payload digest that ``responses`` gives as ``payload_digest`` is kept;
    where there is none it is computed from the body. A null body counts as empty and
    gives empty blocks, a null address or date is left out of the headers, and
    repeated rows give records with equal ids. Other columns are not read.
    """
    rows_of = ["record_id", "target_uri", "date", "http_headers"]
    given = responses["payload_digest"] if "payload_digest" in responses.columns else F.lit(None)
    rows = responses.select(*rows_of, F.coalesce("body", F.lit("")).alias("body"), given.cast("string").alias("given"))
    rows = rows.select(*rows_of, "body", F.coalesce("given", digest(F.col("body"))).alias("payload_digest"))

    def convert(batch: pa.RecordBatch):
        pages = batch.column("body").to_pylist()
        kept = [batch.column(name) for name in names]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(map(page_fields, pages), pa.string()), pa.array(map(page_text, pages), pa.string())], [*names, "fields", "words"])

    names = ["record_id", "target_uri", "date", "http_headers", "payload_digest"]
    schema = "record_id string, target_uri string, date string, http_headers map<string,string>, payload_digest string, fields string, words string"
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("type"), F.col("fields").alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=utf-8").alias("type"), F.col("words").alias("block")),
    )
    made = map_batches(rows, convert, schema).select(*names, F.explode(kinds).alias("made"))
    made = made.select(*names, "made.*").withColumn("new_id", F.when(F.col("warc_type") == "metadata", derived_id(F.col("record_id"), "metadata")).otherwise(derived_id(F.col("record_id"), "conversion")))
    own = F.map_filter(
        F.create_map(
            *(F.lit("WARC-Type"), F.col("warc_type"), F.lit("WARC-Record-ID"), F.col("new_id"), F.lit("WARC-Refers-To"), F.col("record_id")),
            *(F.lit("WARC-Target-URI"), F.col("target_uri"), F.lit("WARC-Date"), F.col("date"), F.lit("Content-Type"), F.col("type")),
            *(F.lit("WARC-Block-Digest"), digest(F.col("block")), F.lit("Content-Length"), F.octet_length("block").cast("string")),
            *(F.lit("WARC-Source-Payload-Digest"), F.col("payload_digest")),
        ),
        lambda name, value: value.isNotNull(),
    )
    source = F.transform_keys(F.coalesce("http_headers", F.create_map().cast("map<string,string>")), lambda name, value: F.concat(F.lit("Source-"), name))
    return made.select(F.col("new_id").alias("record_id"), "warc_type", F.col("record_id").alias("refers_to"), "target_uri", F.map_concat(own, source).alias("headers"), "block")
