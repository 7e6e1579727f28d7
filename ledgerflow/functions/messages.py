"""Message encoding, decoding and validation expressions.

A message carries a sales row as a UTF-8 JSON object. On the wire the payload
is base64 text (``data``); the publishing job writes the raw bytes (``value``).
Validation gives every refused message the first reason it fails:

* ``bad_encoding`` - ``data`` is not standard padded base64 or the bytes are
  not valid UTF-8;
* ``bad_json`` - the text is not a JSON object (bare ``NaN`` values are
  allowed, single quotes are not);
* ``missing_date`` - the field named exactly ``Transaction_Date`` is absent,
  null or empty text;
* ``bad_date`` - that field is not a string naming a real calendar date in
  one of the accepted spellings (see :func:`ledgerflow.functions.dates.routing_date`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import routing_date

REASONS = ("bad_encoding", "bad_json", "missing_date", "bad_date")

# Options of the JSON reader used on payloads: bare NaN/Infinity tokens are
# read as numbers, single-quoted text is not JSON.
PAYLOAD_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# One JSON object with the date as it stands, and the object that seals it.
_SEALED_DATE = "array<struct<Transaction_Date:variant,_end:string>>"
_SEALED_FIELDS = "array<map<string,variant>>"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strict_base64(data: Column | str) -> Column:
    """Bytes of standard padded base64 text; null for any other text.

    The decoder refuses foreign characters and misplaced padding, but skips white space and lets padding
    lack. Both show in the lengths, so that the text need not be matched character by character.
    """
    data = _col(data)

    def if_standard(raw):
        size = F.octet_length(raw)
        padded = (size % 3 == 0) | data.endswith("=")
        return F.when(padded & (F.octet_length(data) == F.ceil(size / 3) * 4), raw)

    return let(F.try_to_binary(data, F.lit("base64")), if_standard)


def utf8_text(raw: Column | str) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(_col(raw).cast("string"))


def decode_data(data: Column | str) -> Column:
    """Payload text of a base64 ``data`` field; null when undecodable."""
    return utf8_text(strict_base64(data))


def payload_fields(text: Column | str, schema: T.DataType | str) -> Column:
    """Parse the payload text with ``schema`` (NaN tokens allowed, single quotes not)."""
    return F.from_json(_col(text), schema, PAYLOAD_JSON_OPTIONS)


def _sealed(text: Column) -> Column:
    """The text as first element of a list whose last one holds the text's own digest.

    Spark's reader stops at the end of an object or list. Only where the digest
    is found second is the text exactly one JSON value: it can't hold its own digest.
    """
    return F.concat(F.lit("["), text, F.lit(',{"_end":"'), F.md5(text), F.lit('"}]'))


def string_value(value: Column) -> Column:
    """A JSON value as text when it is a string; null otherwise."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number_value(value: Column) -> Column:
    """A JSON value as a double when it is a finite number; null otherwise."""
    number = F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))
    return let(number, lambda v: F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v))


def json_items(text: Column | str) -> Column:
    """The objects of a text that is one JSON value: those directly in a list, or the object itself.

    Each is a map from field name to value, and null in place of a list's other
    items. Null when the text is anything else.
    """
    text = _col(text)
    fields = "map<string,variant>"

    def is_object(value):
        return F.schema_of_variant(value).startswith("OBJECT")

    def items(value):
        listed = F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
        return F.transform(F.when(is_object(value), F.array(value)).otherwise(listed), lambda v: F.when(is_object(v), F.try_variant_get(v, "$", fields)))

    def sealed(found):
        seal = F.try_variant_get(F.get(found, F.lit(1)), "$._end", "string")
        return F.when((F.size(found) == 2) & (seal == F.md5(text)), F.get(found, F.lit(0)))

    return let(let(payload_fields(_sealed(text), "array<variant>"), sealed), items)


def text_of(value: Column) -> Column:
    """A JSON value as text, whatever its kind; null for null and bare NaN."""
    text = F.try_variant_get(value, "$", "string")
    return F.when((text != "NaN") | (F.schema_of_variant(value) != "DOUBLE"), text)


def payload_kinds(text: Column | str) -> Column:
    """``array<struct<field, kind>>`` of the top-level fields when the text is one JSON object; null otherwise.

    ``kind`` is string, number, boolean, object, array, or missing for null and
    bare NaN. Of a name that repeats the last value counts.
    """
    text = _col(text)

    def kind(value):
        written = F.schema_of_variant(value)
        nan = (written == "DOUBLE") & F.isnan(F.try_variant_get(value, "$", "double"))
        return (
            F.when(value.isNull() | (written == "VOID") | nan, "missing")
            .when(written == "STRING", "string")
            .when(written == "BOOLEAN", "boolean")
            .when(written.startswith("OBJECT"), "object")
            .when(written.startswith("ARRAY"), "array")
            .otherwise("number")
        )

    def with_fields(found):
        fields = F.map_entries(F.get(found, F.lit(0)))
        sealed = string_value(F.get(F.map_values(F.get(found, F.lit(1))), F.lit(0))) == F.md5(text)
        names = F.reverse(F.transform(fields, lambda e: e["key"]))
        last = F.filter(fields, lambda e, at: F.array_position(names, e["key"]) == F.size(fields) - at)
        return F.when((F.size(found) == 2) & sealed, F.transform(last, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("kind"))))

    return let(payload_fields(_sealed(text), _SEALED_FIELDS), with_fields)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Spark evaluates a lambda's argument once, so binding an expensive value
    (a JSON parse) through a one-element ``transform`` keeps it from being
    recomputed wherever ``body`` refers to it.
    """
    return F.transform(F.array(value), body)[0]


def route(text: Column | str) -> Column:
    """``struct(reason, landing_date)`` of a decoded payload, parsing it once.

    ``reason`` is null for an accepted message; ``landing_date`` is null for a
    refused one.
    """
    text = _col(text)

    # An object whose only closing brace is the last character can't be followed by anything, so it needs no seal.
    ends_once = text.startswith("{") & (F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text))

    def with_end(alone):
        listed = F.when(alone, F.concat(F.lit("["), text, F.lit("]"))).otherwise(_sealed(text))
        return let(payload_fields(listed, _SEALED_DATE), lambda found: with_probe(found, alone))

    def with_probe(found, alone):
        probe = F.get(found, F.lit(0))
        date = probe["Transaction_Date"]
        whole = F.when(alone, F.size(found) == 1).otherwise((F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == F.md5(text)))
        is_object = F.coalesce(probe.isNotNull() & whole, F.lit(False))

        def with_date(written):
            def with_landing(landing):
                reason = (
                    F.when(text.isNull(), F.lit("bad_encoding"))
                    .when(~is_object, F.lit("bad_json"))
                    .when(date.isNull() | F.is_variant_null(date) | F.coalesce(written == "", F.lit(False)), F.lit("missing_date"))
                    .when(landing.isNull(), F.lit("bad_date"))
                )
                return F.struct(reason.alias("reason"), F.when(reason.isNull(), landing).alias("landing_date"))

            return let(routing_date(written), with_landing)

        return let(string_value(date), with_date)

    return let(ends_once, with_end)


def reject_reason(text: Column | str) -> Column:
    """First failing check of a decoded payload (null text: ``bad_encoding``), or null when accepted."""
    return route(text)["reason"]


def encode_row(columns: list[str], schema: T.StructType) -> Column:
    """UTF-8 JSON bytes of a row: every column written, missing values and NaN as null."""
    fields = {f.name: f.dataType for f in schema.fields}
    parts = []
    for c in columns:
        col = F.col(c)
        if isinstance(fields.get(c), (T.DoubleType, T.FloatType)):
            col = F.when(~F.isnan(col), col)
        parts.append(col.alias(c))
    return F.encode(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), "UTF-8")


def add_fields(rows: DataFrame, text: str, fields: str) -> DataFrame:
    """Add the struct ``fields``: payload fields of the column ``text``, named with their types, all parsed in one go.

    It is unpacked from a list of one struct: Spark does not move later filters below that step, where they
    would parse the payload again.
    """
    return rows.select("*", F.explode(F.array(payload_fields(text, f"{fields}, _corrupt string"))).alias("fields"))


def finite(value: Column | str) -> Column:
    """The number when it is finite; null otherwise."""
    value = _col(value)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def finite_double(text: Column | str, field: str) -> Column:
    """A payload field as a double when it is a finite JSON number; null otherwise."""
    schema = T.StructType([T.StructField(field, T.DoubleType()), T.StructField("_corrupt", T.StringType())])
    return let(payload_fields(text, schema)[field], finite)


def integer_field(text: Column | str, field: str) -> Column:
    """A payload field as a bigint when it is a JSON integer; null otherwise."""
    schema = T.StructType([T.StructField(field, T.LongType()), T.StructField("_corrupt", T.StringType())])
    return payload_fields(text, schema)[field]


def string_field(text: Column | str, field: str) -> Column:
    """A payload field as text when it is a JSON string; null otherwise."""
    schema = T.StructType([T.StructField(field, T.VariantType())])
    return let(payload_fields(text, schema)[field], string_value)


def date_text(text: Column | str) -> Column:
    """The payload's ``Transaction_Date`` as written; null unless it is a JSON string."""
    return string_field(text, "Transaction_Date")
