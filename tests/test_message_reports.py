"""Reports over messages, compared with a plain-Python reading of the same messages."""

import base64
import datetime
import json
import math
from collections import defaultdict
from ledgerflow.plans import reports
from ledgerflow.sources.tables import landed, messages
from ledgerflow.streaming import aggregates
from tests import brute_messages as brute


def finite(value):
    return value if isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value) else None


def accepted(rows):
    for r in rows:
        text, reason, day = brute.classify(r.data)
        if reason is None:
            yield r, json.loads(text), day


def close_of(year, month):
    return datetime.datetime(year + month // 12, month % 12 + 1, 1)


def test_month_views_equal_the_latest_versions(spark, tables_dir):
    versions = defaultdict(list)
    for r, fields, day in accepted(messages(spark, tables_dir).collect()):
        if isinstance(fields.get("Transaction_ID"), str):
            versions[fields["Transaction_ID"]].append((r.seq, r.arrival_ts, day, finite(fields.get("Revenue")) or 0.0))
    expected = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for found in versions.values():
        _, _, day, amount = max(found)
        now = expected[day.year, day.month]
        now[2], now[3] = now[2] + 1, now[3] + amount
        for month in {(v[2].year, v[2].month) for v in found}:
            there = [v for v in found if v[1] < close_of(*month)]
            if there and (max(there)[2].year, max(there)[2].month) == month:
                expected[month][0] += 1
                expected[month][1] += max(there)[3]
    got = {(r.year, r.month): tuple(r)[2:] for r in reports.month_close_restatement(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for month, values in expected.items():
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got[month], values, strict=True)), month


def kind_of(value):
    if value is None or value != value:
        return "missing"
    return {bool: "boolean", str: "string", dict: "object", list: "array"}.get(type(value), "number")


def test_every_field_and_kind_is_counted(spark, tables_dir):
    expected = defaultdict(list)
    for r in messages(spark, tables_dir).collect():
        text, reason, _ = brute.classify(r.data)
        if reason not in ("bad_encoding", "bad_json"):
            for field, value in json.loads(text).items():
                expected[field, kind_of(value)].append(r.arrival_ts)
    got = {(r.field, r.kind): tuple(r)[2:] for r in reports.payload_field_inventory(spark, tables_dir).collect()}
    assert got == {key: (len(times), min(times), max(times)) for key, times in expected.items()}


def test_unusual_purchases_are_found_once(spark, tables_dir):
    history = defaultdict(list)
    for r in landed(spark, tables_dir).distinct().collect():
        if r.Customer_ID is not None and r.Revenue is not None and r.Revenue == r.Revenue:
            history[r.Customer_ID].append(r.Revenue)
    limits = {}
    for customer, values in history.items():
        mean = sum(values) / len(values)
        if len(values) >= 10 and min(values) < max(values):
            limits[customer] = mean + 3 * math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    seen, expected = set(), set()
    rows = messages(spark, tables_dir)
    for r, fields, _ in accepted(sorted(rows.collect(), key=lambda r: r.seq)):
        if (r.key, r.data) not in seen:
            seen.add((r.key, r.data))
            customer, revenue = fields.get("Customer_ID"), finite(fields.get("Revenue"))
            if isinstance(customer, int) and revenue is not None and revenue > limits.get(customer, math.inf):
                expected.add(r.seq)
    found = aggregates.unusual_purchases(rows, aggregates.spending_profiles(landed(spark, tables_dir))).collect()
    assert sorted(r.seq for r in found) == sorted(expected) and expected
