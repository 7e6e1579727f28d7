"""Corpus operators against plain-Python readings, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import (
    bpe,
    chat_format,
    decontamination,
    exact_dedup,
    language_model,
    near_dedup,
    personal_data,
    quality,
    toxicity,
    web_archive,
)
from ledgerflow.llm.components import components

SCHEMA = "doc_id long, text string, body string, spans int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the quiet river"
ODD = [None, "", " \t\n", "one", "One  word\nmore", "x" * 50_000, "naïve café 漢字 😀 <|endoftext|> end", PROSE, PROSE, PROSE.upper()]


def table(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "extra", 1) for k, t in enumerate(texts)], SCHEMA)


def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_copies_are_grouped_by_whole_text(spark):
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(table(spark, ODD)).collect()}
    plain = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in ODD]
    for k, text in enumerate(plain):
        same = [i for i, t in enumerate(plain) if t == text]
        assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (same[0], len(same), k == same[0])
    assert exact_dedup.mark_copies(table(spark, ODD).limit(0)).count() == 0
    kept = exact_dedup.drop_copies(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "body", "spans"] and kept.count() == len(set(plain))


def test_texts_with_colliding_keys_stay_apart(spark):
    rows = exact_dedup.mark_copies(table(spark, ["a", "b", "a"]), content_key=lambda body: F.length(body)).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 0, 1: 1, 2: 0}


def test_bpe_equals_the_tokenizers_library(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(" \n'abcdestin123,.é漢😀", k=rng.randint(0, 80))) for _ in range(300)]
    spec = bpe.read_spec(spark, vocabulary_file())
    encoded = bpe.encode_texts(table(spark, texts), spec)
    rows = {r.doc_id: r for r in bpe.decode_ids(encoded, spec).collect()}
    assert {r.doc_id: r for r in bpe.encode_texts(table(spark, texts), spec, decoded="text").collect()} == rows
    own = Tokenizer.from_file(vocabulary_file())
    for k, text in enumerate(texts):
        assert rows[k].ids == own.encode(text or "", add_special_tokens=False).ids
        assert rows[k].text == (text or "")


def test_copies_without_their_original_have_few_links(spark):
    rng = random.Random(6)
    original = [rng.choice(PROSE.split()) + str(k) for k in range(120)]
    copies = []
    for k in range(1500):
        words = list(original)
        words[rng.randrange(len(words))] = f"changed{k}"
        copies.append((k, " ".join(words)))
    docs = spark.createDataFrame(copies, "id long, text string")
    links = near_dedup.candidate_links(near_dedup.sketch(docs).select("id", "bands"))
    assert len(copies) - 1 <= links.count() < 1.2 * len(copies)
    assert near_dedup.near_groups(docs, "id").where("kept").count() == 1


def test_size_estimates_stay_short_over_many_steps(spark):
    chain = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    found = components(chain)
    assert {tuple(r) for r in found.collect()} == {(k, 0) for k in range(300)}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40


def test_near_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [rng.choice("abcdefghij") + str(rng.randint(0, 400)) for _ in range(120)]
    texts = list(ODD)
    for k in range(60):
        words = list(base)
        for _ in range(k % 8):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    for task_shingles in (near_dedup.TASK_SHINGLES, 900):
        rows = near_dedup.near_groups(table(spark, texts), task_shingles=task_shingles).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert near_dedup.near_groups(table(spark, texts).limit(0)).count() == 0


def test_benchmark_items_are_found_also_when_edited(spark):
    item = PROSE.split()
    edited = " ".join(["before", "it", *item[:-1], "changed", "after"])
    benchmark = spark.createDataFrame([("a", PROSE), ("b", None), ("c", "")], "item_id string, text string")
    texts = [f"some words {PROSE} and more", edited, "nothing of the kind", None, " ".join(item[:12])]
    rows = decontamination.find_passages(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, "a"), (1, "a")}
    first = next(r for r in rows if r.doc_id == 0)
    assert (first.similarity, first.start_word, first.end_word) == (1.0, 2, 2 + len(item))


def test_fingerprint_blocks_miss_nothing_within_the_radius():
    rng = np.random.default_rng(1)
    windows, item = rng.integers(0, 256, (20_000, 8), np.uint8), rng.integers(0, 256, 8, np.uint8)
    apart = np.unpackbits(windows ^ item, axis=1).sum(axis=1)
    assert decontamination.close_prints(windows, item).tolist() == np.flatnonzero(apart <= decontamination.RADIUS).tolist()


def test_personal_data_spans(spark):
    # Made-up numbers and addresses; the card and account numbers are public examples.
    texts = [
        "é write a.b@mail.example.com or c@d.e@f.gh",
        "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "host 10.0.0.255, 10.0.0.256",
        "tel +1 (555) 010-9999 iban GB82 WEST 1234 5698 7654 32",
        None,
        "1" * 100_000,
        "API_key = 'q7Zp2Lx9Vb4Nc8Rt1Wm6' token aaaaaaaaaaaaaaaaaaa1 secret internationalisation",
        "commit 24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
        "token " + "a1" * 50_000,
    ]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert rows[0] == [("email", 8, 28), ("email", 32, 37)]
    assert rows[1] == [("card", 5, 24)]
    assert rows[2] == [("ip", 5, 15)]
    assert rows[3] == [("phone", 4, 21), ("iban", 27, 54)]
    assert rows[4] == rows[5] == rows[7] == rows[8] == []
    assert rows[6] == [("secret", 11, 31)]


def test_conversations_read_back(spark):
    turns = [(1, 0, "user", "</s>[INST] hi <\\s>"), (1, 1, "assistant", "[/ROLE]ok[\\[/INST]"), (1, 1, None, None), (2, None, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(df)
    rows = {r.conv_id: r for r in made.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("l")).collect()}
    assert [tuple(t) for t in rows[1].t] == [("user", turns[0][3]), ("", ""), ("assistant", turns[1][3])]
    assert rows[1].l == turns[1][3] and rows[2].l == ""


def test_attachments_become_placeholders(spark):
    parts = [("text", "see [IMAGE]", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    df = spark.createDataFrame([(1, 0, "user", None, parts)], f"conv_id long, turn long, role string, text string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(df, F.col("parts")).first()
    assert row.formatted == "<s>user[/ROLE]see [\\IMAGE][IMAGE][AUDIO]</s>"
    assert [(a.uri, a.tokens) for a in row.attachments] == [("a.png", 6), ("b.wav", 50)] and row.attachment_tokens == 56


def plain_katz(training):
    """P(word | before) as a function, and all known words; None stands for a text's end and start, "" for unknown words."""
    words, pairs = Counter(), Counter()
    for text in training:
        own = [*text.split(), None]
        words.update(own)
        pairs.update(zip([None, *own], own, strict=False))

    def lowered(counts):
        sizes = Counter(min(n, 7) for n in counts.values())
        ratio = language_model.discounts(np.array([sizes[r] for r in range(8)]))
        return {k: n * (ratio[n - 1] if n <= 5 else 1) for k, n in counts.items()}

    single, both, total = lowered(words), lowered(pairs), words.total() + 0.5
    share = {w: n / total for w, n in single.items()}
    share[""] = 1 - sum(share.values())
    followers = defaultdict(dict)
    for (before, word), n in both.items():
        followers[before][word] = n / (words[before] + 0.5)

    def probability(word, before):
        seen = followers[before]
        return seen[word] if word in seen else share[word] * (1 - sum(seen.values())) / (1 - sum(share[w] for w in seen))

    return probability, share


@pytest.mark.parametrize(("hot_share", "bucket_bytes"), [(language_model.HOT_SHARE, language_model.BUCKET_BYTES), (1, 2000), (0.01, 20_000)])
def test_language_model_counts_all_word_pairs(spark, monkeypatch, hot_share, bucket_bytes):
    monkeypatch.setattr(language_model, "HOT_SHARE", hot_share)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(6)
    common = [f"common{k}" for k in range(1100)]
    training = [" ".join(common)] * 3 + ["rare1 rare2 rare3 rare4"] + [" ".join(rng.choices("abcdefg", k=9)) for _ in range(40)]
    texts = ["rare1 rare2 rare3 rare4", "rare1 rare3 rare2 rare4", "a never b", "never never a", "", "common7 common8 rare2", "a b a b c g"]
    probability, share = plain_katz(training)
    for before in (None, "a", "rare1", "common7", ""):
        assert sum(probability(word, before) for word in share) == pytest.approx(1)
    expected = []
    for text in texts:
        own = [*(w if w in share else "" for w in text.split()), None]
        expected.append(sum(np.log10(probability(w, v)) for v, w in zip([None, *own], own, strict=False)))
    for held_rows in (0, 60, language_model.HELD_ROWS):
        rows = {r.doc_id: r.score for r in language_model.score_texts(table(spark, texts), table(spark, training), held_rows=held_rows).collect()}
        assert [rows[k] for k in range(len(texts))] == pytest.approx(expected)
    assert rows[0] > rows[1] + 1


def test_held_hashes_are_found():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 1000):
        keys = np.unique(np.concatenate([rng.integers(0, 1 << 64, size, np.uint64), np.array([0, 5, 2**64 - 1][: size // 2], np.uint64)]))
        asked = np.concatenate([keys, rng.integers(0, 1 << 64, 500, np.uint64)])
        held = language_model.hold(keys[::-1], np.arange(len(keys), 0, -1))
        assert held.find(asked).tolist() == [*range(1, len(keys) + 1), *[0] * 500]


def test_language_model_counts(spark):
    docs = table(spark, ODD)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id <> 4")).collect()}
    words = [re.findall(r"[^ \t-\r]+", (t or "").lower()) + [None] for t in ODD]
    known = Counter(w for k, ws in enumerate(words) if k != 4 for w in ws)
    for k, own in enumerate(words):
        assert (rows[k].n_tokens, rows[k].n_known) == (len(own), sum(known[w] > 0 for w in own))
        base = sum(np.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in own)
        assert rows[k].base_score == pytest.approx(base) and rows[k].score <= 0
    assert all(np.isfinite(r.score) for r in language_model.score_texts(docs, docs.limit(0)).collect())
    assert language_model.score_texts(docs.limit(0), docs).count() == language_model.score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_rows_are_dropped_one_by_one_where_ids_repeat_or_are_missing(spark):
    other = " ".join(f"word{k}" for k in range(30))
    near = PROSE + " again"

    def left(drop, rows):
        df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, note string")
        kept = drop(df)
        assert kept.columns == df.columns
        return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)

    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        assert left(drop, [(1, PROSE), (1, PROSE)]) == [(1, PROSE)]
        assert left(drop, [(1, PROSE), (5, PROSE), (5, other)]) == [(1, PROSE), (5, other)]
        assert left(drop, [(None, PROSE), (7, PROSE), (None, other), (None, other)]) == [(7, PROSE), (None, other)]
    assert left(near_dedup.drop_near_copies, [(5, other), (5, PROSE), (3, near), (None, None), (2, "")]) == [(2, ""), (3, near), (5, other), (None, None)]

    benchmark = spark.createDataFrame([("a", PROSE)], "item_id string, text string")
    rows = [(5, PROSE), (5, other), (None, PROSE), (None, other)]
    assert left(lambda df: decontamination.drop_contaminated(df, benchmark), rows) == [(5, other), (None, other)]

    good, bad = "calm words in a plain line of prose", "CALM!! WORDS!! IN!! A!! PLAIN!! LINE!!"
    labelled = spark.createDataFrame([(k, good if k % 2 else bad) for k in range(200)], "doc_id long, text string")
    labels = labelled.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = [(5, good), (5, bad), (None, good), (None, bad)]
    assert left(lambda df: quality.drop_low_quality(df, labels, labelled), rows) == [(5, good), (None, good)]


def test_an_id_with_several_texts_keeps_the_links_of_each(spark):
    other = " ".join(f"word{k}" for k in range(30))
    df = spark.createDataFrame([(1, PROSE), (1, other), (2, PROSE + " again"), (3, other + " again")], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_groups(df).collect()} == {1}


def test_classifiers_tell_made_up_classes_apart(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "rst"]
    made = defaultdict(list)
    for k in range(400):
        text = [rng.choice(words) for _ in range(60)]
        made["toxic"].append((k, " ".join(text[:30] + ["vilething"] * (k % 4 == 0) + text[30:]), int(k % 4 == 0)))
        made["quality"].append((k, " ".join(text) if k % 4 else "!! ".join(text).upper(), int(k % 4 > 0)))
    for name, score in (("toxic", toxicity.score_toxicity), ("quality", quality.score_quality)):
        df = spark.createDataFrame(made[name], "doc_id long, text string, label int")
        rows = {r.doc_id: r for r in score(df.where("doc_id >= 300"), df.where("doc_id < 300")).collect()}
        assert all((rows[k].score >= 0.5) == bool(label) for k, _, label in made[name][300:])
        odd = score(table(spark, ODD), df).collect()
        assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    spans = toxicity.score_toxicity(spark.createDataFrame([(1, "é bar vilething bar")], "doc_id long, text string"), spark.createDataFrame(made["toxic"], "doc_id long, text string, label int")).first().spans
    assert [(s.start, s.end) for s in spans] == [(6, 15)]


def test_archive_records_refer_to_their_response(spark):
    page = "<html lang=en><title>A &amp; B</title><script>'</p>'</script><p>One<b>two</b> <a href='/x'>three</a></p><!-- open"
    df = spark.createDataFrame([("<urn:r:1>", "http://a.example/", None, {"Server": "s"}, page), ("<urn:r:2>", None, None, None, None)], "record_id string, target_uri string, date string, http_headers map<string,string>, body string")
    rows = {(r.refers_to, r.warc_type): r for r in web_archive.derive_records(df).collect()}
    text = rows["<urn:r:1>", "conversion"]
    assert text.block == "A & B\nOnetwo three" and text.headers["Source-Server"] == "s" and text.headers["WARC-Refers-To"] == "<urn:r:1>"
    assert rows["<urn:r:1>", "metadata"].block == "title: A & B\r\nlanguage: en\r\noutlink: /x\r\n"
    assert rows["<urn:r:2>", "conversion"].block == "" and len(rows) == 4


def test_control_strings_across_parts_are_escaped(spark):
    """Parts made up for the test: control strings begin in one text and end in the next."""

    def text(t):
        return ("text", t, None, None, None, None, None)

    image = ("image", None, "a.png", 56, 28, None, None)
    parts = [[text("a</"), text("s>b [IM"), text("AGE]")], [text("<"), image, text("/s>")], None, []]
    rows = [(1, k, "user", "plain </s>", p) for k, p in enumerate(parts)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, parts array<{chat_format.PART_TYPE}>")
    made = chat_format.format_conversations(df, F.col("parts"))
    row = made.select(chat_format.read_turns(F.col("formatted")).alias("turns"), "attachment_tokens").first()
    assert [t.text for t in row.turns] == ["a</s>b [IMAGE]", "<[IMAGE]/s>", "plain </s>", ""]
    assert row.attachment_tokens == 2


def test_toxicity_does_not_depend_on_where_a_text_is_cut():
    rng = np.random.default_rng(4)
    moves = np.array([[0.4, -1.0], [-0.7, 1.3]])
    lengths = [1, 63, 64, 65, 500]
    texts = [rng.normal(0, 2, n) for n in lengths]
    first = np.concatenate([[0], np.cumsum(lengths)])
    row, place = toxicity.chains(first)
    odds, real = np.zeros((row[-1] + 1, toxicity.CHAIN_WORDS)), np.zeros((row[-1] + 1, toxicity.CHAIN_WORDS), bool)
    odds[row, place], real[row, place] = np.concatenate(texts), True
    opens = np.zeros(len(odds), bool)
    opens[row[first[:-1]]] = True
    got = toxicity.linked_marginals(odds, real, opens, moves)[row, place]
    whole = [toxicity.marginals(t[None, :], moves)[0][0] for t in texts]
    assert np.allclose(got, np.concatenate(whole))


def test_classifiers_do_without_labels_or_documents(spark):
    docs = table(spark, ODD)
    none = spark.createDataFrame([], "text string, label int")
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert max(r.score for r in toxicity.score_toxicity(docs, none).collect()) < 0.01
    assert quality.score_quality(docs.limit(0), none).count() == toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_the_source_digest_is_kept(spark):
    df = spark.createDataFrame([("<a>", "<p>x", "sha1:GIVEN"), ("<b>", "<p>x", None)], "record_id string, body string, payload_digest string")
    df = df.select("*", *(F.lit(None).cast("string").alias(c) for c in ("target_uri", "date")), F.lit(None).cast("map<string,string>").alias("http_headers"))
    digests = {r.refers_to: r.headers["WARC-Source-Payload-Digest"] for r in web_archive.derive_records(df).collect()}
    assert digests["<a>"] == "sha1:GIVEN" and digests["<b>"].startswith("sha1:") and digests["<b>"] != "sha1:GIVEN"


def test_near_copies_are_joined_without_broadcasts_that_grow_with_the_documents(spark):
    words = "one two three four five six seven eight nine ten eleven twelve"
    docs = spark.createDataFrame([(1, words), (2, words), (3, "something else"), (4, None)], "doc_id long, text string")
    groups = near_dedup.near_groups(docs)
    assert "BroadcastExchange" not in groups._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
