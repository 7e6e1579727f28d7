"""State of streaming aggregates, on messages made up for the test."""

import os
from datetime import datetime

from ledgerflow.schema import MESSAGE_SCHEMA
from ledgerflow.sources.topic import append_to_topic, read_topic_stream
from ledgerflow.streaming.aggregates import current_rows, first_copies, run_update_query


def test_small_state_is_not_cut_into_as_many_parts_as_a_shuffle(spark, tmp_path):
    values = {"shard_id": 1, "arrival_ts": datetime(2024, 1, 5), "key": "k", "data": "e30="}
    rows = [tuple(({"seq": seq} | values)[name] for name in MESSAGE_SCHEMA.names) for seq in (1, 2)]
    append_to_topic(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{tmp_path}/topic")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        run_update_query(first_copies(read_topic_stream(spark, f"{tmp_path}/topic", MESSAGE_SCHEMA)), f"{tmp_path}/out", ["fingerprint"])
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
    parts = [name for name in os.listdir(tmp_path / "out/_checkpoint/state/0") if name.isdigit()]
    assert len(parts) <= 2 * spark.sparkContext.defaultParallelism
    assert [row.seq for row in current_rows(spark, f"{tmp_path}/out").collect()] == [1]
