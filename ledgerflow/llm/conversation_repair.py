"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept (cost 0), given another role (1), deleted
(2) or inserted empty (5); a turn that breaks off costs 5 more unless it is
deleted, and blank or repeated turns must go. The edits of a conversation are
named by their initials, D, I, K and R, in an audit string.

The cheapest repair is a lightest derivation in Knuth's sense. An item says
that a part of the conversation is repaired and which state the result is in;
an item and a step that starts where it ends derive a longer item. Costs only
grow along a derivation, so the first time an item leaves the agenda its cost
and audit are final. Long conversations are cut into segments that are solved
side by side for every state they may be entered in; the same agenda then
chains the segments.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import map_batches
from ledgerflow.workspace import new_folder

# States of the repaired text: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
NEXT_STATE = {(EMPTY, "s"): OPENED, (EMPTY, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
COMPLETE = (EMPTY, ANSWERED)
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
# A segment spans at most 2 to this power places.
SEGMENT_BITS = 10

Weight = tuple[int, str]
Item = tuple[int, int]


def lightest(start: Item, steps: Callable[[Item], Iterable[tuple[Item, int, str]]], goals: set[Item]) -> dict[Item, Weight]:
    """The least (cost, audit) of each goal that can be derived from ``start``.

    ``steps(item)`` gives the items one step further with the step's cost and audit.
    """
    agenda, final, wanted = [(0, "", start)], {}, set(goals)
    while agenda and wanted:
        cost, audit, item = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, audit)
        wanted.discard(item)
        for after, more, edits in steps(item):
            if after not in final:
                heapq.heappush(agenda, (cost + more, audit + edits, after))
    return {goal: final[goal] for goal in goals if goal in final}


def turn_steps(codes: str) -> Callable[[Item], Iterator[tuple[Item, int, str]]]:
    """Steps over turns given as codes.

    A code is the role's initial (``o`` for any role but system, user and
    assistant), upper case if the turn breaks off, or ``x`` if it must go.
    """

    def steps(item):
        at, state = item
        new_role = NEXT_STATE[state, "a" if state == ASKED else "u"]
        yield (at, new_role), INSERT, "I"
        if at < len(codes):
            code = codes[at]
            yield (at + 1, state), DELETE, "D"
            if code != "x":
                more = BROKEN_OFF if code.isupper() else 0
                yield (at + 1, new_role), REROLE + more, "R"
                if (state, code.lower()) in NEXT_STATE:
                    yield (at + 1, NEXT_STATE[state, code.lower()]), more, "K"

    return steps


def segment_moves(codes: str, states: Iterable[int]) -> list[tuple[int, int, int, str]]:
    """``(state before, state after, cost, audit)`` of the cheapest repair between each two states."""
    goals = {(len(codes), state) for state in range(4)}
    return [
        (before, after, cost, audit)
        for before in states
        for (_, after), (cost, audit) in lightest((0, before), turn_steps(codes), goals).items()
    ]


def chain(segments: list[list[tuple[int, int, int, str]]]) -> Weight:
    """The cheapest repair of a conversation from the moves of its segments in order."""

    def steps(item):
        at, state = item
        if at < len(segments):
            for before, after, cost, audit in segments[at]:
                if before == state:
                    yield (at + 1, after), cost, audit

    return min(lightest((0, EMPTY), steps, {(len(segments), state) for state in COMPLETE}).values())


def edits(audit: str, codes: str) -> Iterator[tuple[int | None, str, str | None]]:
    """``(turn's index, edit, new role)`` of each edit; inserted turns have no index, kept and deleted ones no new role."""
    state, at = EMPTY, 0
    for edit in audit:
        role = None
        if edit in "IR":
            role = "assistant" if state == ASKED else "user"
            state = NEXT_STATE[state, role[0]]
        elif edit == "K":
            state = NEXT_STATE[state, codes[at].lower()]
        yield (None if edit == "I" else at), edit, role
        at += edit != "I"


def _ordered(turns: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """``conv, turn, role, text, place``: all turns in order, with places that rise by 1 within a task.

    The rows are written to the cluster's shared checkpoint folder, so that a
    repeated task reads the same places. A long conversation spreads over
    several tasks.
    """
    conv, turn, role, text = (F.col(n) for n in names)
    rows = turns.select(conv.alias("conv"), turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("given", F.monotonically_increasing_id()).orderBy("conv", F.col("turn").asc_nulls_first(), "role", "text", "given")
    folder = new_folder(turns.sparkSession, "ordered-turns")
    rows.drop("given").withColumn("place", F.monotonically_increasing_id()).write.parquet(folder)
    return turns.sparkSession.read.parquet(folder)


def _faults(rows: DataFrame) -> DataFrame:
    """``conv, place, initial, fault``; fault is the first of blank, duplicate and truncated that holds, or null."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = rows.select("conv", "place", F.substring("role", 1, 1).alias("initial"), last.alias("last"), content.alias("content"))
    # Copies collapse before the shuffle, and places are unique, so no join key is hot.
    firsts = rows.groupBy("conv", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return rows.join(firsts, "place", "left").select("conv", "place", "initial", fault.alias("fault"))


def _edits(faults: DataFrame) -> DataFrame:
    """``conv, step, place, edit, new_role``: the edits of the cheapest repair of each conversation in order."""
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    conv_type = faults.schema["conv"].dataType.simpleString()
    segments = faults.groupBy("conv", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.min("place").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda turn: turn["code"]), "").alias("codes"),
    )
    heads = segments.groupBy("conv").agg(F.min("first").alias("first")).select("first", F.lit(True).alias("is_head"))
    segments = segments.join(heads, "first", "left")

    def solve(batch: pa.RecordBatch):
        rows = zip(batch["codes"].to_pylist(), batch["is_head"].to_pylist(), strict=True)
        moves = [[dict(zip(("before", "after", "cost", "audit"), m, strict=True)) for m in segment_moves(codes, [EMPTY] if head else range(4))] for codes, head in rows]
        kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["first"], batch["codes"], pa.array(moves, kind)], ["conv", "first", "codes", "moves"])

    moves = "array<struct<before:int,after:int,cost:long,audit:string>>"
    solved = map_batches(segments.select("conv", "first", "codes", "is_head"), solve, f"conv {conv_type}, first long, codes string, moves {moves}")
    whole = solved.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("first", "codes", "moves"))).alias("parts"))

    def finish(batch: pa.RecordBatch):
        for at, parts in enumerate(batch["parts"]):
            parts = parts.as_py()
            audit = chain([[(m["before"], m["after"], m["cost"], m["audit"]) for m in part["moves"]] for part in parts])[1]
            codes = "".join(part["codes"] for part in parts)
            places = [part["first"] + k for part in parts for k in range(len(part["codes"]))]
            done = [(None if index is None else places[index], edit, role) for index, edit, role in edits(audit, codes)]
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)]
            conv = batch["conv"].take(pa.array([at] * len(done), pa.int64()))
            yield pa.RecordBatch.from_arrays([conv, pa.array(range(len(done)), pa.int64()), *columns], ["conv", "step", "place", "edit", "new_role"])

    return map_batches(whole, finish, f"conv {conv_type}, step long, place long, edit string, new_role string")


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row per edit in order.

    Returns ``conv_id, step, edit, turn, role, text, initial, fault``. Rows
    whose edit is not D are the repaired conversation, with its roles and
    texts; inserted turns have no turn number and empty text. ``initial`` and
    ``fault`` describe the turn as given.

    Turns are taken by number, those without one first; of equal numbers by
    role and text. Missing roles and texts count as empty, an empty text is
    blank, and turns without a conversation id form one conversation. Ties go
    to the audit that is least in ASCII order. An empty table gives no rows,
    and other columns are not read. One task holds a few bytes for each turn of
    a conversation, never its texts.
    """
    rows = _ordered(turns, (conv_id, turn, role, text))
    faults = _faults(rows)
    found = _edits(faults)
    given = found.where("edit <> 'I'").drop("conv").join(faults.drop("conv"), "place").join(rows, "place")
    given = given.select("conv", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text", "initial", "fault")
    turn_type = rows.schema["turn"].dataType
    none = F.lit(None).cast("string")
    added = found.where("edit = 'I'").select(
        "conv", "step", "edit", F.lit(None).cast(turn_type).alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"), none.alias("initial"), none.alias("fault")
    )
    return given.unionByName(added).withColumnRenamed("conv", "conv_id")


class _Summary:
    """Counts and digest of one conversation, fed with its edits in order."""

    def __init__(self):
        self.turns, self.initial, self.illegal = [None, None, 0], None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.cost, self.audit, self.digest, self.written = 0, [], hashlib.sha256(), False

    def add(self, edit, turn, role, text, initial, fault):
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (BROKEN_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.turns[1]:
                self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if edit != "D":
            self.digest.update(("\n" if self.written else "").encode() + f"{role}:{text}".encode())
            self.written = True

    def row(self):
        low, high, distinct = self.turns
        gaps = 0 if low is None else high - low + 1 - distinct
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and what its repair costs.

    Returns ``conv_id``, ``gaps`` (turn numbers left out), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours, the repair's ``cost`` and ``audit``, and ``repaired_sha256``
    over the repaired turns. Texts stream through the task that hashes them.
    Ids in ``conversations`` without any turn get zeros and the digest of no text.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    repaired = repair(turns)
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")

    def run(batches):
        now, summary, done, id_kind = None, None, [], None

        def finished():
            columns = [pa.array(c) for c in zip(*(row for _, row in done), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], id_kind), *columns], ["conv_id", *names])

        for batch in batches:
            ids, id_kind = batch["conv_id"], batch["conv_id"].type
            columns = [batch[c].to_pylist() for c in ("edit", "turn", "role", "text", "initial", "fault")]
            for at, step in enumerate(batch["step"].to_pylist()):
                if step == 0:
                    if summary:
                        done.append((now, summary.row()))
                    now, summary = ids[at].as_py(), _Summary()
                summary.add(*(c[at] for c in columns))
            if len(done) >= 1000:
                yield finished()
                done = []
        if summary:
            done.append((now, summary.row()))
            yield finished()

    schema = f"conv_id {id_type}, " + ", ".join(f"{n} {'string' if n in ('audit', 'repaired_sha256') else 'long'}" for n in names)
    report = ordered.mapInArrow(run, schema)
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    filled = [F.coalesce(n, F.lit(hashlib.sha256().hexdigest() if n == "repaired_sha256" else "" if n == "audit" else 0)).alias(n) for n in names]
    return ids.join(report, ids["id"].eqNullSafe(report["conv_id"]), "left").select(F.col("id").alias("conv_id"), *filled)
