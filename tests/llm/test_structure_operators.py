"""Sharding, spelling variants and conversation repair against plain readings, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import conversation_repair, sharding, spelling

ODD = [None, "", " \t\n", "one", "x" * 50_000, "naïve café 漢字 😀"]
SCHEMA = "doc_id long, text string, content string, rows int"


def table(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "extra", 1) for k, t in enumerate(texts)], SCHEMA)


def test_shards_are_even_in_bytes_and_rows(spark):
    rng = random.Random(3)
    texts = ODD + ["word " * rng.randint(1, 400) + str(k) for k in range(3000)]
    # One text is held by a third of all rows, another by a few.
    texts += ["copied text"] * 1500 + ["rare copy"] * 5
    rows = sharding.assign_shards(table(spark, texts), shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        shards[r.shard].append(r)
    assert set(shards) == set(range(8))
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r.size for r in members) for members in shards.values()]
    assert max(sizes) < 1.03 * min(sizes)
    # One document is 50,000 letters without a space, so its shard holds fewer others.
    counts = [len(members) for members in shards.values()]
    assert max(counts) < 1.2 * min(counts)
    assert len({r.shard for r in rows if texts[r.doc_id] == "rare copy"}) == 1
    assert len({r.shard for r in rows if not texts[r.doc_id]}) == 1


def test_shards_of_odd_tables(spark):
    assert sharding.assign_shards(table(spark, ODD).limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.size) for r in sharding.assign_shards(repeated).collect()) == [(0, 1), (0, 2), (1, 2), (1, 2)]


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}
    out = {}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None)
    return out


@pytest.mark.parametrize("block", [1024, 3])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(block)
    words = {"straightforward": 4000, "Éclairage": 30, "l" * 3000: 9, "l" * 3001: 900}
    for base in ("receive", "separate", "definitely", "prefixes", "prefixed"):
        words[base] = rng.randint(1, 3000)
        for _ in range(25):
            at = rng.randrange(len(base))
            changed = base[:at] + rng.choice(["", "e", "é", base[at] * 2]) + base[at + 1 :]
            if len(changed) >= 7:
                words.setdefault(changed, rng.randint(2, 40))
    words |= {"straightforwar": 300, "straightforwa": 20, "straightforw": 2}
    rows = spelling.variant_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    assert {r.word: tuple(r)[1:] for r in rows} == plain_variants(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD, "Letters, letters LETTERS éCLAIRAGE; short", "abcdefg1abcdefg"]
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(spelling.LOWER)) if len(w) >= 7)
    got = {r.word: r.n for r in spelling.word_counts(table(spark, texts)).collect()}
    assert got == {w: n for w, n in expected.items() if n >= 2} == {"letters": 3, "abcdefg": 2}
    assert spelling.variant_groups(spelling.word_counts(table(spark, [None, ""]))).count() == 0


def plain_repair(turns):
    """(cost, audit, text) of the cheapest repair, from all edits of every turn in order."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def insert(best):
        for _ in range(4):
            for state, (cost, audit, out) in list(best.items()):
                for role in ("user", "assistant"):
                    offer(best, after.get((state, role[0])), (cost + 5, audit + "I", [*out, f"{role}:"]))
        return best

    def offer(best, state, candidate):
        if state is not None and (state not in best or candidate[:2] < best[state][:2]):
            best[state] = candidate

    best, seen = insert({"": (0, "", [])}), set()
    for role, text in turns:
        body = text.strip(" \t\n\r\v\f")
        gone = not body or (role, text) in seen
        seen.add((role, text))
        further = {}
        for state, (cost, audit, out) in best.items():
            offer(further, state, (cost + 2, audit + "D", out))
            if not gone:
                more = 0 if body[-1] in ".!?" else 5
                offer(further, after.get((state, role[:1])), (cost + more, audit + "K", [*out, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    offer(further, after.get((state, new[0])), (cost + more + 1, audit + "R", [*out, f"{new}:{text}"]))
        best = insert(further)
    cost, audit, out = min(best[state] for state in ("", "a") if state in best)
    return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


# Turns made up for the test: sound, broken off, blank and repeated ones in any order.
TEXTS = ["Yes.", "Why?", "it broke o", " \n", "", "Fine!", "So be it."]


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(9)
    conversations = {
        c: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(TEXTS) + rng.choice(["", f" {k}."])) for k in range(rng.randint(1, 9))]
        for c in range(60)
    }
    # Long enough for several segments.
    conversations[60] = [(rng.choice(["user", "assistant", "assistant", "system"]), f"{k}" + rng.choice([".", ".", ""])) for k in range(2600)]
    rows = [(c, k, role, text, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    for c, given in conversations.items():
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == plain_repair(given), given


def test_reports_of_odd_conversations(spark):
    rows = [
        (1, None, "user", "No number."),
        (1, 3, "user", "Three."),
        (1, 7, None, None),
        (None, 1, "user", "No conversation?"),
        (None, 2, "assistant", "None."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.repair_report(turns, ids).collect()}
    assert got == {1: (3, 1, 0, 0, 2, 3, "KRD"), 2: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = conversation_repair.repair(turns).where("conv_id = 1 and edit <> 'D'").orderBy("step").collect()
    assert [(r.role, r.text) for r in repaired] == [("user", "No number."), ("assistant", "Three.")]
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0
