"""Message reports checked against a plain-Python reading of every message."""

from collections import Counter

from ledgerflow.functions.messages import reject_reason, strict_base64
from ledgerflow.sources.tables import messages
from ledgerflow.streaming.aggregates import customer_totals
from tests import brute_messages as brute


def _expected(spark, tables_dir):
    rows = messages(spark, tables_dir).collect()
    return rows, {r.seq: brute.classify(r.data) for r in rows}


def test_messages_are_parsed_once_where_accepted_ones_are_chosen(spark):
    """Messages made up for the test."""
    from ledgerflow.streaming.ingest import classify

    values = ['{"Transaction_Date":"2024-01-05"}', '{"Transaction_Date":""}', "{"]
    rows = spark.createDataFrame([(v.encode(),) for v in values] + [(None,)], "value binary")
    accepted = classify(rows).where("reason IS NULL").select("payload", "landing_date")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [(r.payload, str(r.landing_date)) for r in accepted.collect()] == [(values[0], "2024-01-05")]
    assert sorted(r.reason or "" for r in classify(rows).collect()) == ["", "bad_encoding", "bad_json", "missing_date"]


def test_payload_fields_are_parsed_together(spark):
    """Messages made up for the test."""
    from ledgerflow.streaming.current import latest_versions

    values = ['{"Transaction_ID":"a","Revenue":1.5}', '{"Transaction_ID":"b","Revenue":NaN}', '{"Transaction_ID":"c","Revenue":"x"}', '{"Transaction_ID":5}']
    rows = spark.createDataFrame([(k, f'{v[:-1]},"Transaction_Date":"2024-01-05"}}'.encode()) for k, v in enumerate(values)], "seq bigint, value binary")
    found = latest_versions(rows)
    # Once to judge the message, and once for its fields.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2
    assert sorted((r.Transaction_ID, r.Revenue) for r in found.collect()) == [("a", 1.5), ("b", None), ("c", None)]


def test_only_standard_base64_is_decoded(spark):
    # Texts made up for the test: white space, lacking or misplaced padding and foreign characters.
    texts = ["", "QQ==", "QUI=", "QUJD", "QR==", "QQ", "QQ  ", "QUI ", "QUJD\n", "QU JD", "QUI=QUJD", "====", "QUJ-", "QUJDR", "QUI=\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "data string").select("data", strict_base64("data").alias("raw"))
    got = {r.data: bytes(r.raw) for r in rows.collect() if r.raw is not None}
    assert got == {"": b"", "QQ==": b"A", "QUI=": b"AB", "QUJD": b"ABC", "QR==": b"A"}
    assert "RLIKE" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_braces_and_text_after_an_object(spark):
    # Payloads made up for the test, some deliberately broken.
    dated = '"Transaction_Date": "2024-01-02"'
    reasons = {
        f"{{{dated}}}": None,
        f'{{{dated}, "note": "}}"}}': None,
        f'{{{dated}, "promo": {{"code": "A"}}}}': None,
        f"{{{dated}}} ": None,
        f"{{{dated}}}}}": "bad_json",
        f"{{{dated}}} x": "bad_json",
        f"{{{dated}, x}}": "bad_json",
        f"{{{dated}": "bad_json",
        "{}": "missing_date",
    }
    rows = spark.createDataFrame([(t,) for t in reasons], "payload string").select("payload", reject_reason("payload").alias("reason"))
    assert {r.payload: r.reason for r in rows.collect()} == reasons


def test_customer_totals_keep_no_payload_while_resends_are_dropped(spark, small_dir):
    plan = customer_totals(messages(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "first(Revenue" in plan and "first(payload" not in plan
