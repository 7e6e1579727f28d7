"""A plain-Python reading of messages, used to check the Spark jobs row by row."""

import base64
import binascii
import datetime
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\Z")
US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})\Z")
COMPACT = re.compile(r"^(\d{4})(\d{2})(\d{2})\Z")


def decode(data):
    if data is None or len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return None
    try:
        raw = base64.b64decode(data, validate=True)
        return raw.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None


def written_date(text):
    for pat, order in ((ISO, (1, 2, 3)), (US, (3, 1, 2)), (COMPACT, (1, 2, 3))):
        m = pat.match(text)
        if m:
            y, mo, d = (int(m.group(i)) for i in order)
            try:
                return datetime.date(y, mo, d)
            except ValueError:
                return None
    return None


def classify(data):
    """(payload, reason, landing date) of one message."""
    text = decode(data)
    if text is None:
        return None, "bad_encoding", None
    try:
        obj = json.loads(text)
    except ValueError:
        return text, "bad_json", None
    if not isinstance(obj, dict):
        return text, "bad_json", None
    value = obj.get("Transaction_Date")
    if value is None or value == "":
        return text, "missing_date", None
    if not isinstance(value, str):
        return text, "bad_date", None
    day = written_date(value)
    if day is None:
        return text, "bad_date", None
    return text, None, day
