"""Personal data in texts: spans of e-mail and IP addresses, payment cards, phone and bank account numbers, and secrets.

Regular expressions propose spans, checksums and value ranges confirm them,
and words nearby raise a span's score. All of it runs as Spark SQL
expressions. Patterns use possessive repeats and start only where a run of
their characters starts (or where the last match ended), so their time grows
in proportion to the text, however long a run of digits or letters it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_table


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether the digits of a number pass the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(_digits(number)), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def iban_valid(account: Column) -> Column:
    """Whether an international bank account number leaves remainder 1 by 97."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    def value(c: Column) -> Column:
        return F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)

    rest = F.aggregate(
        F.split(turned, ""), F.lit(0), lambda r, c: (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
    )
    return rest == 1


def _octets_valid(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _looks_random(word: Column) -> Column:
    """Whether a word mixes letters and digits and has at least ten different characters."""
    return word.rlike("[0-9]") & word.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(word, ""))) >= 10)


# Words beside which a long random word is taken for a credential.
SECRET_WORDS = "token|secret|passw|credential|auth|(?:api|access|private)[ _-]?key"


class Kind(NamedTuple):
    """How one kind of personal data is found.

    ``hint`` is a cheap pattern without which a text cannot hold the kind;
    ``near`` are words that raise the score of a span when they stand close by.
    """

    name: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str


KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.8,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _octets_valid,
        0.6,
        "ip|host|server|address",
    ),
    Kind(
        "card",
        "[0-9][ -]?[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        lambda m: F.length(_digits(m)).between(13, 19) & luhn_valid(m),
        0.7,
        "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.7,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        iban_valid,
        0.8,
        "iban|account|bank",
    ),
    Kind(
        "local_phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9+(])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda m: F.lit(True),
        0.3,
        "phone|tel|call|mobile|fax",
    ),
    Kind(
        "secret",
        f"(?i){SECRET_WORDS}",
        "(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
        _looks_random,
        0.3,
        SECRET_WORDS,
    ),
)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
NEAR_CHARS = 40
NEAR_BONUS = 0.2
MIN_SCORE = 0.5


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed, scored spans of one kind, in order; positions count code points and ends are exclusive.

    The text between matches gives each match's position. A match that its
    check refuses is dropped and not tried again at a later start.
    """
    step = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        around = F.lower(F.substr(text, F.greatest(start - NEAR_CHARS, F.lit(0)) + 1, end - start + 2 * NEAR_CHARS))
        score = F.lit(kind.score) + F.when(around.rlike(rf"\b(?:{kind.near})"), NEAR_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        found = part["match"].isNotNull() & kind.confirm(part["match"])
        return F.struct(
            end.alias("at"),
            F.when(found, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).cast(SPAN_TYPE).alias("spans"),
        )

    none = F.array().cast(SPAN_TYPE)
    found = F.aggregate(step, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    found = F.filter(found, lambda span: span["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end, score) by kind, then start.

    A null text counts as empty and gives an empty array; rows that repeat an
    id each give a row. Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    return rows.select("doc_id", F.concat(*(spans_of(F.col("body"), kind) for kind in kinds)).alias("spans"))


def _of_kinds(spans: Column, names: list[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(names))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts of the four common kinds, a digest of their spans, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    common = [kind.name for kind in KINDS[:4]]
    counts = [F.size(_of_kinds(F.col("spans"), [k])).cast("long").alias(f"n_{k}") for k in common]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written(_of_kinds(F.col("spans"), common)), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
