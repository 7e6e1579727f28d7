"""Messages, dates and merges on inputs that are nearly right. All texts are made up for the test."""

import base64

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import event_time, routing_date
from ledgerflow.functions.messages import decode_data, reject_reason, string_field
from ledgerflow.streaming.current import merge_latest, read_current
from ledgerflow.workspace import new_folder
from tests import brute_messages as brute

PAYLOADS = [
    '{"Transaction_Date":"2024-01-05"}',
    '\n\t{"Transaction_Date":"2024-01-05"} ',
    '{"Transaction_Date":"2024-01-05"} xyz',
    '{"Transaction_Date":"2024-01-05"}{"a":1}',
    '{"Transaction_Date":"2024-01-05"},{"a":1}',
    '{"Transaction_Date":20240105,"n":{"Transaction_Date":"x"}}',
    '{"Transaction\\u005fDate":"20240105","Revenue":NaN}',
    '{"Transaction_Date":"20240105"}',
    '{"Transaction_Date":"2024-01-05\\n"}',
    "{'Transaction_Date':'2024-01-05'}",
    '[{"Transaction_Date":"2024-01-05"}]',
    '{"Transaction_Date":"2024-01-05"}]',
    '{"Transaction_Date":"2024-01-05"}] garbage',
    '{"Transaction_Date":"2024-01-05"}],[1',
    '{"Transaction_Date":"2024-01-05"},{"_end":"x"}],[1',
    '{"Transaction_Date":NaN}',
    '{"Transaction_Date":null}',
    '{"Transaction_Date":"x","Transaction_Date":"2024-01-05"}',
    '{"Transaction_Date":["2024-01-05"]}',
    "null",
    "",
    "{}",
]

# Values of one field, and the field's text where it has one.
ID_PAYLOADS = [
    ('{"Transaction_ID":5,"n":{"Transaction_ID":"x"}}', None),
    ('{"Transaction\\u005fID":"TX1"}', "TX1"),
    ('{"Transaction_ID":"NaN"}', "NaN"),
    ('{"Transaction_ID":NaN}', None),
    ('{"n":{"Transaction_ID":"x"}}', None),
    ('{"Transaction_ID":""}', ""),
]


def test_payloads_are_judged_as_strict_json(spark):
    df = spark.createDataFrame([(k, p) for k, p in enumerate(PAYLOADS)], "k int, text string")
    got = {r.k: r.reason for r in df.select("k", reject_reason("text").alias("reason")).collect()}
    assert got == {k: brute.classify(base64.b64encode(p.encode()).decode())[1] for k, p in enumerate(PAYLOADS)}


def test_a_field_is_text_only_where_it_is_a_json_string(spark):
    df = spark.createDataFrame([(k, p) for k, (p, _) in enumerate(ID_PAYLOADS)], "k int, text string")
    got = {r.k: r.id for r in df.select("k", string_field("text", "Transaction_ID").alias("id")).collect()}
    assert got == {k: text for k, (_, text) in enumerate(ID_PAYLOADS)}


def test_a_line_break_after_a_value_makes_it_unreadable(spark):
    row = spark.range(1).select(
        event_time(F.lit("2024-01-05\n")).alias("time"),
        routing_date(F.lit("2024-01-05\n")).alias("day"),
        decode_data(F.lit("e3A\n")).alias("text"),
    ).first()
    assert tuple(row) == (None, None, None)


def test_merge_keeps_rows_when_columns_or_bucket_counts_change(spark):
    table = new_folder(spark, "merge-test")
    merge_latest(spark, spark.range(100).selectExpr("id", "1 AS version"), table, "id", "version", buckets=4)
    merge_latest(spark, spark.range(2).selectExpr("id", "2 AS version", "'x' AS extra"), table, "id", "version", buckets=7)
    rows = read_current(spark, table).collect()
    assert len(rows) == 100
    assert {r.id for r in rows if r.version == 2 and r.extra == "x"} == {0, 1}
