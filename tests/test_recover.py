"""Repair of refused messages, on messages made up for the test."""

import base64
import json
from datetime import date

from ledgerflow.sources.landing import read_landing_lines
from ledgerflow.streaming.recover import recovered, run_recovery
from ledgerflow.workspace import new_folder

DAY = date(2024, 1, 5)
# Payload, and its repaired records as (item, Transaction_ID, Revenue).
CASES = [
    ('{"Transaction_ID":"a","Transaction_Date":"2024-01-05"}', []),
    ('{"Transaction_ID":"b","transaction_date":"2024-01-05","Revenue":1.5,"note":{"deep":[1,null]}}', [(1, "b", 1.5)]),
    ('{"Transaction_ID":5,"TRANSACTION_DATE":"1/5/2024","Transaction_Date":"","Revenue":"2"}', [(1, None, None)]),
    ('{"Transaction_Date":null,"transaction_Date":"20240105","Revenue":NaN}', [(1, None, None)]),
    ('{"transaction_date":"2024-01-05","TRANSACTION_DATE":"2024-01-05"}', []),
    ('{"Transaction_Date":"soon","transaction_date":"2024-01-05"}', []),
    ('[1,{"Transaction_ID":"c","Transaction_Date":"2024-01-05","Revenue":true},[],{"transaction_date":"2024-01-05T10:00:00Z","Revenue":3}]', [(2, "c", None), (4, None, 3.0)]),
    ('[[{"Transaction_Date":"2024-01-05"}]]', []),
    ('{"transaction_date":"2024-01-05"}]', []),
    ('{"transaction_date":"2024-01-05"},{"transaction_date":"2024-01-05"}', []),
    ("{'transaction_date':'2024-01-05'}", []),
    ("[]", []),
    ("", []),
    (None, []),
]


def messages(spark):
    rows = [(i, "k", None if t is None else base64.b64encode(t.encode()).decode()) for i, (t, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "seq long, key string, data string")


def test_records_are_repaired(spark):
    rows = recovered(messages(spark)).collect()
    got = {(r.seq, r.item, r.Transaction_ID, r.Revenue) for r in rows if r.item}
    assert got == {(i, *record) for i, (_, records) in enumerate(CASES) for record in records}
    assert all(r.landing_date == DAY for r in rows if r.item)
    assert {r.seq for r in rows if not r.item} == {i for i, (_, records) in enumerate(CASES) if i and not records}


def test_repaired_records_land_once_with_every_field(spark):
    work = new_folder(spark, "recover-test")
    messages(spark).write.parquet(f"{work}/topic")
    for _ in range(2):
        stream = spark.readStream.schema("seq long, key string, data string").parquet(f"{work}/topic")
        run_recovery(stream, f"{work}/landing", f"{work}/repairs")
        lines = read_landing_lines(spark, f"{work}/landing").collect()
        assert len(lines) == 5 and {(r.year, r.month, r.day) for r in lines} == {(2024, 1, 5)}
        records = [json.loads(r.payload) for r in lines]
        assert {"Transaction_ID": "b", "Transaction_Date": "2024-01-05", "Revenue": 1.5, "note": {"deep": [1, None]}} in records
