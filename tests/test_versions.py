"""Versioned tables and the erasure of customers, on rows made up for the tests."""

import json
import os

import pytest

from ledgerflow.plans import erase
from ledgerflow.sources import versions
from ledgerflow.sources.landing import read_landing_lines, write_lines
from ledgerflow.sources.versions import live_version, publish_version, remove_superseded
from ledgerflow.workspace import new_folder

LINES = [
    ('{"Customer_ID":1,"note":"erase me"}', "2024", "01", "05"),
    ('{"Customer_ID":2,  "Revenue":NaN}', "2024", "01", "05"),
    ('{"Customer_ID":null}', "2024", "01", "05"),
    ('{"Customer_ID":1,"note":"erase me"}', "2024", "02", "01"),
]
CURATED = [(1, "erase me", 2024, 1), (2, "stays", 2024, 1), (None, "stays", None, None)]


def tables(spark):
    work = new_folder(spark, "versions-test")
    lines = spark.createDataFrame(LINES, "value string, year string, month string, day string")
    publish_version(spark, f"{work}/landing", lambda folder: write_lines(lines, folder))
    rows = spark.createDataFrame(CURATED, "Customer_ID long, note string, year int, month int")
    publish_version(spark, f"{work}/curated", lambda folder: rows.write.partitionBy("year", "month").parquet(folder))
    return f"{work}/landing", f"{work}/curated"


def left(spark, landing, curated):
    lines = sorted(r.payload for r in read_landing_lines(spark, live_version(spark, landing)).collect())
    return lines, sorted(r.Customer_ID or 0 for r in spark.read.parquet(live_version(spark, curated)).collect())


def files_holding(folder, text):
    found = []
    for path, _, names in os.walk(folder.removeprefix("file:")):
        found += [n for n in names if text.encode() in open(os.path.join(path, n), "rb").read()]
    return found


def version_folders(table):
    return [n for n in os.listdir(table.removeprefix("file:")) if n.startswith("table_version=")]


KEPT = (sorted(line for line, *_ in LINES if json.loads(line)["Customer_ID"] != 1), [0, 2])


def test_erased_customers_are_in_no_file(spark):
    landing, curated = tables(spark)
    requests = spark.createDataFrame([(1,), (1,), (99,), (None,)], "Customer_ID long")
    assert files_holding(landing, "erase me") and files_holding(curated, "erase me")
    assert erase.erase_customers(spark, requests, landing, curated) == []
    assert left(spark, landing, curated) == KEPT
    assert not files_holding(landing, "erase me") and not files_holding(curated, "erase me")
    live = live_version(spark, landing)
    assert erase.erase_customers(spark, requests, landing, curated) == []
    assert live_version(spark, landing) == live


def test_versions_of_earlier_runs_are_named_and_left(spark, monkeypatch):
    landing, curated = tables(spark)
    older = [live_version(spark, landing), live_version(spark, curated)]
    monkeypatch.setattr(versions, "_written", set())
    requests = spark.createDataFrame([(1,)], "Customer_ID long")
    assert erase.erase_customers(spark, requests, landing, curated) == older
    assert left(spark, landing, curated) == KEPT and all(files_holding(folder, "erase me") for folder in older)


def test_partitions_are_replaced_or_added_to(spark):
    table = new_folder(spark, "versions-test")

    def write(rows):
        return spark.createDataFrame(rows, "v string, a int, b int").write.partitionBy("a", "b").parquet

    def held():
        return sorted((r.v, r.a, r.b) for r in versions.read_live(spark.read, spark, table).collect())

    publish_version(spark, table, write([("x", 1, 1), ("y", 1, None), ("z", 2, 1)]))
    assert versions.publish_partitions(spark, table, write([("Y", 1, None)]), 2)
    assert held() == [("Y", 1, None), ("x", 1, 1), ("z", 2, 1)]
    assert versions.publish_partitions(spark, table, write([("X", 1, 1)]), 2, append=True)
    assert not versions.publish_partitions(spark, table, write([]), 2)
    assert remove_superseded(spark, table) == []
    assert held() == [("X", 1, 1), ("Y", 1, None), ("x", 1, 1), ("z", 2, 1)]
    with pytest.raises(ValueError, match="spread"):
        live_version(spark, table)


def test_a_failure_midway_loses_nothing_and_is_completed(spark, monkeypatch):
    landing, curated = tables(spark)
    before = left(spark, landing, curated)
    requests = spark.createDataFrame([(1,)], "Customer_ID long")

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(erase, "write_lines", fail)
        with pytest.raises(RuntimeError):
            erase.erase_customers(spark, requests, landing, curated)
    assert left(spark, landing, curated) == before
    with monkeypatch.context() as patch:
        patch.setattr(erase, "remove_superseded", fail)
        with pytest.raises(RuntimeError):
            erase.erase_customers(spark, requests, landing, curated)
    assert left(spark, landing, curated)[0] == KEPT[0] and files_holding(landing, "erase me")
    erase.erase_customers(spark, requests, landing, curated)
    assert left(spark, landing, curated) == KEPT
    assert not files_holding(landing, "erase me") and not files_holding(curated, "erase me")


def test_only_one_of_two_writers_publishes(spark):
    table = new_folder(spark, "versions-test")
    publish_version(spark, table, spark.range(1).write.parquet)

    def overtaken(folder):
        spark.range(2).write.parquet(folder)
        publish_version(spark, table, spark.range(3).write.parquet)

    with pytest.raises(Exception, match="exist"):
        publish_version(spark, table, overtaken)
    assert spark.read.parquet(live_version(spark, table)).count() == 3
    assert len(version_folders(table)) == 3
    assert remove_superseded(spark, table) == [] and len(version_folders(table)) == 1
    assert spark.read.parquet(live_version(spark, table)).count() == 3
    with pytest.raises(FileNotFoundError):
        live_version(spark, new_folder(spark, "versions-test"))


def test_a_rebuild_goes_live_only_if_no_month_loses_rows(spark, small_dir):
    from ledgerflow.operators.curation import curate
    from ledgerflow.plans.etl import checked_rebuild
    from ledgerflow.sources.curated import write_curated
    from ledgerflow.sources.tables import landed

    rows = landed(spark, small_dir)
    table = new_folder(spark, "versions-test")
    first = publish_version(spark, table, lambda folder: write_curated(curate(rows.where("day <= 15")), folder))
    refused = checked_rebuild(spark, rows.where("day > 10"), table)
    assert refused.where("removed > 0").count() and live_version(spark, table) == first
    accepted = checked_rebuild(spark, rows, table)
    assert not accepted.where("removed > 0").count() and live_version(spark, table) != first
    assert accepted.where("new_rows <> live_rows + added - removed").isEmpty()
    assert spark.read.parquet(live_version(spark, table)).count() == curate(rows).count()
