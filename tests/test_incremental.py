"""Curation of newly landed files, and product suggestions, on rows made up for the tests."""

import json
import math

from ledgerflow.operators.curation import curate
from ledgerflow.plans.etl import update_curated
from ledgerflow.sources.landing import landed_records, read_landed_records
from ledgerflow.sources.versions import live_folders
from ledgerflow.workspace import new_folder


def line(sale, day, date=None, **values):
    row = {
        "Transaction_ID": sale, "Customer_ID": 1, "Product_ID": "p", "Product_Name": "n", "Category": "c", "Units_Sold": 1,
        "Revenue": 2.0, "Discount_Applied": 0.5, "Transaction_Date": date or day, "Payment_Method": "m", "Ship_City": "s",
    }
    return json.dumps(row | values), *day.split("-")


def test_new_files_are_added_once(spark):
    work = new_folder(spark, "incremental-test")
    zone, table = f"{work}/landing", f"{work}/curated"

    def deliver(*lines):
        rows = spark.createDataFrame(lines, "value string, year string, month string, day string")
        rows.write.partitionBy("year", "month", "day").mode("append").text(zone)
        return sorted(map(str, update_curated(spark, zone, table).collect())), live_folders(spark, table)

    first = deliver(line("a", "2024-01-05"), line("b", "2024-01-05"), line("b", "2024-01-05"), line("c", "2024-02-01", "2/1/2024"))
    assert len(first[0]) == 3
    # One copy, one row that differs in its date's spelling only, one incomplete row and one of a new month.
    second = deliver(line("a", "2024-01-05"), line("a", "2024-01-05", "2024-01-05 "), line("d", "2024-01-06", Ship_City=None), line("e", "2024-03-01"))
    assert len(second[0]) == 5 and set(first[1]) < set(second[1])
    assert second[0] == sorted(map(str, curate(read_landed_records(spark, zone)).collect()))
    assert deliver(line("c", "2024-02-01", "2/1/2024"), line("e", "2024-03-01")) == second


def test_curating_landed_lines_parses_each_once(spark):
    lines = spark.createDataFrame([(line("a", "2024-01-05")[0], 2024, 1, 5)], "payload string, year int, month int, day int")
    rows = curate(landed_records(lines))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert rows.count() == 1
