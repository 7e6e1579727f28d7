"""The pipeline end to end, and its stages on hand-made rows."""

import base64
import json

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from ledgerflow.schema import MESSAGE_SCHEMA
from ledgerflow.streaming.ingest import classify


def _envelopes(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, str) and p.startswith("raw:") else base64.b64encode(p.encode("utf-8")).decode()
        rows.append((i, 0, None, f"K{i}", data.removeprefix("raw:")))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


CASES = [
    ('{"Transaction_Date":"2024-01-05","extra":{"a":[1]}}', None, "2024-01-05"),
    ('{"Transaction_Date":"2024-01-05","Revenue":NaN}', None, "2024-01-05"),
    ('{"Transaction_Date":"2024-01-05","Revenue":"abc"}', None, "2024-01-05"),
    ('{"Transaction_Date":"01/05/2024"}', None, "2024-01-05"),
    ('{"Transaction_Date":"20240105"}', None, "2024-01-05"),
    ('{"Transaction_Date":"2024-01-05T23:30:00-05:00"}', None, "2024-01-05"),
    ("{}", "missing_date", None),
    ('{"Transaction_Date":null}', "missing_date", None),
    ('{"Transaction_Date":""}', "missing_date", None),
    ('{"transaction_date":"2024-01-05"}', "missing_date", None),
    ('{"Transaction_Date":"2024-02-30"}', "bad_date", None),
    ('{"Transaction_Date":"31/31/2023"}', "bad_date", None),
    ('{"Transaction_Date":NaN}', "bad_date", None),
    ('{"Transaction_Date":0}', "bad_date", None),
    ('{"Transaction_Date":20240105}', "bad_date", None),
    ('{"Transaction_Date":', "bad_json", None),
    ("{'Transaction_Date':'2024-01-05'}", "bad_json", None),
    ('[{"Transaction_Date":"2024-01-05"}]', "bad_json", None),
    ("null", "bad_json", None),
    ("", "bad_json", None),
    ("raw:/w==", "bad_encoding", None),
    ("raw:e3!0=", "bad_encoding", None),
    ("raw:e30", "bad_encoding", None),
]


def test_message_validation_cases(spark):
    """Hand-made payloads (invented for the test) and the reason or landing day each gets."""
    got = classify(_envelopes(spark, [c[0] for c in CASES])).orderBy("seq").collect()
    for (payload, reason, day), row in zip(CASES, got):
        assert row.reason == reason, (payload, row.reason)
        assert (str(row.landing_date) if row.landing_date else None) == day, payload


def test_a_hot_day_is_written_by_several_tasks(spark, tmp_path):
    """Messages made up for the test, nearly all of one day."""
    from ledgerflow.schema import PUBLISHED_SCHEMA
    from ledgerflow.sources.landing import read_landing_lines
    from ledgerflow.sources.topic import read_topic_stream
    from ledgerflow.streaming.ingest import run_ingest

    day = F.when(F.col("id") < 4000, "2024-01-05").otherwise("2023-12-31")
    value = F.encode(F.to_json(F.struct(day.alias("Transaction_Date"), F.col("id").alias("n"))), "UTF-8")
    spark.range(4010).select(F.col("id").cast("string").alias("key"), value.alias("value")).write.parquet(str(tmp_path / "topic"))
    # So few rows would otherwise be joined into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run_ingest(read_topic_stream(spark, str(tmp_path / "topic"), PUBLISHED_SCHEMA), str(tmp_path / "landing"), str(tmp_path / "rejects"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert read_landing_lines(spark, str(tmp_path / "landing")).groupBy("day").count().orderBy("day").collect() == [(5, 4000), (31, 10)]
    files = {d: len(list((tmp_path / "landing").glob(f"*/*/day={d}/*.txt"))) for d in ("05", "31")}
    assert files["05"] > 2 and files["31"] <= 2


def test_further_fields_reach_the_curated_table(spark, tmp_path):
    """Sales invented for the test: two differ only in a field that the usual columns lack."""
    from ledgerflow.plans.etl import rebuild_curated, rebuild_from_table
    from ledgerflow.schema import TXN_SCHEMA

    sale = {"Transaction_ID": "T1", "Customer_ID": 1, "Product_ID": "P", "Product_Name": "N", "Category": "C", "Units_Sold": 1,
            "Revenue": 9.0, "Discount_Applied": 0.1, "Payment_Method": "Card", "Ship_City": "X", "Transaction_Date": "2024-01-05"}
    day = tmp_path / "landing" / "year=2024" / "month=01" / "day=05"
    day.mkdir(parents=True)
    (day / "part.json").write_text("".join(json.dumps(sale | {"Coupon": c}) + "\n" for c in ("a", "b", "b")))
    schema = StructType([*TXN_SCHEMA.fields, StructField("Coupon", StringType())])
    landing, curated = str(tmp_path / "landing"), str(tmp_path / "curated")
    rows = rebuild_curated(spark, landing, curated, "landing_with_coupons", schema).collect()
    assert sorted(r.Coupon for r in rows) == ["a", "b"] and {r.Discount_Amount for r in rows} == {1.0}
    (day / "part.json").write_text(json.dumps(sale | {"Coupon": "c"}) + "\n")
    spark.catalog.refreshTable("landing_with_coupons")
    assert [r.Coupon for r in rebuild_from_table(spark, "default.landing_with_coupons", curated).collect()] == ["c"]
