"""Chat conversations as training text with a loss mask.

Each turn is written ``<s>role[/ROLE]content</s>``. Content may be plain text
or typed parts: text is written as it is, and an image, audio clip or document
becomes a placeholder, with its reference and the number of model tokens it
expands to listed in the same order. Control strings that occur inside texts
get a backslash after their first character, one more than they already have,
so that reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings with a meaning in formatted text or to chat models' tokenizers.
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[IMAGE]", "[AUDIO]", "[DOCUMENT]")
_TAILS = "|".join(c[1:].replace("]", r"\]") for c in CONTROL_STRINGS)

# A content part; fields that do not apply to its kind are null.
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 560


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", r"$1$2$3")


# The written forms of attachments.
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}


def write_parts(parts: Column) -> Column:
    """The written form of a turn's parts: escaped text, and a placeholder for each attachment.

    An unknown kind is written as text. Neighbouring texts are escaped as one,
    as control strings may begin in one and end in the next. A text that ends
    like the beginning of a control string gets no such ending from a
    placeholder, which is whole in itself.
    """
    texts = F.transform(parts, lambda p: F.when(~F.coalesce(p["kind"], F.lit("")).isin(*PLACEHOLDERS), F.coalesce(p["text"], F.lit(""))))

    def add(written, at):
        kind, text = parts[at]["kind"], texts[at]
        mark = F.create_map(*(F.lit(x) for pair in PLACEHOLDERS.items() for x in pair))[kind]
        whole = F.concat(written["done"], escape(written["text"]), mark)
        return F.when(text.isNull(), F.struct(whole.alias("done"), F.lit("").alias("text"))).otherwise(
            F.struct(written["done"].alias("done"), F.concat(written["text"], text).alias("text"))
        )

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("text"))
    places = F.when(F.size(parts) > 0, F.sequence(F.lit(0), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(places, start, add, lambda written: F.concat(written["done"], escape(written["text"])))


def part_tokens(part: Column) -> Column:
    """How many tokens an attachment takes once expanded; a missing size counts as 0."""
    patches = F.ceil(part["width"] / IMAGE_PATCH) * F.ceil(part["height"] / IMAGE_PATCH)
    size = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
        .when(part["kind"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE)
    )
    return F.coalesce(size, F.lit(0)).cast("long")


def text_parts(text: Column) -> Column:
    """A plain text as a list of one part."""
    rest = [F.lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *rest)).cast(f"array<{PART_TYPE}>")


def format_conversations(turns: DataFrame, parts: Column | None = None, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments, attachment_tokens``.

    ``turns`` has ``conv_id, turn, role, text``; ``parts`` (an array of
    ``PART_TYPE``) replaces ``text`` where given. Turns follow ``turn``; equal
    ones follow role, then content, and repeated rows are separate turns. Null
    roles and texts count as empty. ``loss_spans`` are the (start, end) code
    points of the contents that a model learns to write. Positions are summed
    and turns gathered in one shuffle by conversation.
    """
    content = text_parts(F.col("text")) if parts is None else F.coalesce(parts, text_parts(F.col("text")))
    media = F.filter(content, lambda p: p["kind"].isin("image", "audio", "document"))
    rows = turns.select(
        "conv_id",
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        (escape(F.coalesce("text", F.lit(""))) if parts is None else write_parts(content)).alias("body"),
        F.transform(media, lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), part_tokens(p).alias("tokens"))).alias("media"),
    ).select(
        "*",
        F.concat(F.lit("<s>"), escape(F.col("role")), F.lit("[/ROLE]")).alias("head"),
        F.col("role").isin(*learned_roles).alias("learned"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    size = F.length("head") + F.length("body") + len("</s>")
    placed = rows.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len("</s>")).alias("start"),
        "head",
        "body",
        "learned",
        "media",
    )
    turn = F.struct("place", "start", "head", "body", "learned", "media")
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    attachments = F.flatten(F.transform("turns", lambda t: t["media"]))
    return gathered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["learned"]),
            lambda t: F.struct(t["start"].alias("start"), (t["start"] + F.length(t["body"])).alias("end")),
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped; placeholders stay."""
    written = F.slice(F.split(formatted, "</s>", -1), 1, F.size(F.split(formatted, "</s>", -1)) - 1)
    halves = F.transform(written, lambda t: F.split(F.substr(t, F.lit(len("<s>") + 1)), r"\[/ROLE\]", 2))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(
        F.transform(
            loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
        ),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: turn count, digests of the turns and of the learned text, and sizes."""
    formatted = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
