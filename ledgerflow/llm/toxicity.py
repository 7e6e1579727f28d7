"""Toxic spans by a linear-chain conditional random field.

Words are in one of two states, plain or toxic. A word's own hash and its first
letters weigh for or against the toxic state, and transitions let it spread to
neighbours. Documents carry labels, words do not: a word counts as labelled
toxic when it stands in a toxic document and its features hardly occur outside
such documents. Forward-backward marginals then give each word's probability;
a document's score is its highest one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import fold, labelled_sample, map_batches, read_table
from ledgerflow.llm.words import LOWER, Words, mix, read_words, slices

# Labelled documents to learn from, at most.
SAMPLE_DOCS = 3000
# Words in a row of the arrays that texts are laid out in.
CHAIN_WORDS = 64
WEIGHTS = 1 << 22
PREFIXES = (4, 5)
# A feature marks toxic words when toxic documents are such a share of those that hold it, and it follows so many
# different words there that the chance of any feature getting there by luck is under LUCK. Counting the words before
# it, not documents, keeps copies of one text from adding up.
MIN_TOXIC_SHARE = 0.9
LUCK = 0.05
MIN_SCORE = 0.5
TRAINING_STEPS = 60
# Rows of the sample's texts that the weights are fitted to, at most; those with toxic words come first.
TRAINING_CHAINS = 6000


class Model(NamedTuple):
    """Feature weights for the toxic state, and a 2 x 2 table of transition weights."""

    weights: np.ndarray
    moves: np.ndarray


def features(words: Words) -> np.ndarray:
    """For each word the slots of its hash and of its first letters, and slot 0, which all words share."""
    if not len(words.begin):
        return np.zeros((0, 2 + len(PREFIXES)), np.int64)
    slots, prefix = [np.zeros(len(words.begin), np.uint64), words.hashes], np.zeros(len(words.begin), np.uint64)
    for k in range(max(PREFIXES)):
        at = words.begin + k
        letter = np.where(at < words.end, LOWER[words.data[np.minimum(at, len(words.data) - 1)]], 0)
        prefix = prefix * np.uint64(257) + letter.astype(np.uint64)
        if k + 1 in PREFIXES:
            slots.append(mix(prefix + np.uint64(k << 56)))
    return np.stack([(s & np.uint64(WEIGHTS - 1)).astype(np.int64) for s in slots], axis=1)


def chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out as rows of at most ``CHAIN_WORDS`` words: row and place of each word."""
    count = np.diff(first)
    rows = -(-count // CHAIN_WORDS)
    place = np.arange(first[-1]) - np.repeat(first[:-1], count)
    return np.repeat(np.cumsum(rows) - rows, count) + place // CHAIN_WORDS, place % CHAIN_WORDS


def marginals(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of the toxic state at each place of each chain, given all of it; also the forward and backward parts."""
    ahead, behind = odds.copy(), np.zeros_like(odds)
    for t in range(1, odds.shape[1]):
        before = ahead[:, t - 1]
        ahead[:, t] += np.logaddexp(moves[0, 1], moves[1, 1] + before) - np.logaddexp(moves[0, 0], moves[1, 0] + before)
        after = odds[:, -t] + behind[:, -t]
        behind[:, -t - 1] = np.logaddexp(moves[1, 0], moves[1, 1] + after) - np.logaddexp(moves[0, 0], moves[0, 1] + after)
    return ahead + behind, ahead, behind


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def train(slots: np.ndarray, toxic: np.ndarray, real: np.ndarray) -> Model:
    """Fit a field to labelled chains by gradient ascent on their likelihood.

    ``slots`` is chains x places x features, ``toxic`` the labels, ``real`` false at padding.
    """
    used, local = np.unique(slots, return_inverse=True)
    local = local.reshape(slots.shape)
    weights, moves = np.zeros(len(used)), np.zeros((2, 2))
    pace, pace_moves = np.full(len(used), 1e-3), np.full((2, 2), 1e-3)
    joined = real[:, 1:] & real[:, :-1]
    seen = np.array([[((toxic[:, :-1] == a) & (toxic[:, 1:] == b) & joined).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(TRAINING_STEPS):
        odds = np.where(real, weights[local].sum(axis=2), 0.0)
        both, ahead, behind = marginals(odds, moves)
        miss = np.where(real, toxic - _chance(both), 0.0)
        slope = np.bincount(local.ravel(), np.repeat(miss.ravel(), slots.shape[2]), len(used)) - 0.01 * weights
        after = (odds + behind)[:, 1:]
        pair = np.stack([[moves[a, b] + a * ahead[:, :-1] + b * after for b in (0, 1)] for a in (0, 1)])
        pair = np.exp(pair - pair.max(axis=(0, 1)))
        expected = (pair / pair.sum(axis=(0, 1)) * joined).sum(axis=(2, 3))
        slope_moves = seen - expected - 0.01 * moves
        pace += slope**2
        pace_moves += slope_moves**2
        weights += 0.5 * slope / np.sqrt(pace)
        moves += 0.1 * slope_moves / np.sqrt(pace_moves)
    out = np.zeros(WEIGHTS, np.float32)
    out[used] = weights
    return Model(out, moves)


def label_words(slots: np.ndarray, before: np.ndarray, doc: np.ndarray, toxic_doc: np.ndarray) -> np.ndarray:
    """Which words count as toxic: those in toxic documents with a feature that hardly occurs elsewhere.

    ``before`` is the hash of the word before each word.
    """
    slot, where = np.divmod(np.unique(slots.ravel() * len(toxic_doc) + np.repeat(doc, slots.shape[1])), len(toxic_doc))
    inside, everywhere = np.bincount(slot, toxic_doc[where], WEIGHTS), np.bincount(slot, minlength=WEIGHTS)
    hot = toxic_doc[doc] == 1
    follows = (slots[hot] << 41) | (before[hot] >> np.uint64(23)).astype(np.int64)[:, None]
    places = np.bincount(np.unique(follows) >> 41, minlength=WEIGHTS)
    usual = np.clip(toxic_doc.mean(), 0.01, 0.9)
    enough = np.log(max((everywhere > 2).sum(), 1) / LUCK) / -np.log(usual)
    telling = (places >= enough) & (inside >= MIN_TOXIC_SHARE * everywhere)
    return telling[slots].any(axis=1) & hot


def fit(sample: DataFrame) -> Model:
    """Learn the field from a bounded sample of ``text, label``."""
    found = sample.select("text", F.col("label").cast("int").alias("label")).toArrow()
    if not found.num_rows:
        # Slot 0 weighs for every word.
        return Model(np.where(np.arange(WEIGHTS) == 0, -60, 0).astype(np.float32), np.zeros((2, 2)))
    slots, hashes, firsts = [], [np.zeros(1, np.uint64)], [np.zeros(1, np.int64)]
    for batch in found.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            words = read_words(part.column("text"))
            slots.append(features(words))
            hashes.append(words.hashes)
            firsts.append(firsts[-1][-1] + words.first[1:])
    slots, first = np.concatenate(slots), np.concatenate(firsts)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    toxic = label_words(slots, np.concatenate(hashes)[:-1], doc, found.column("label").to_numpy())
    row, place = chains(first)
    rows = int(row.max()) + 1 if len(row) else 0
    hot = np.zeros(rows, bool)
    hot[row[toxic]] = True
    order = np.argsort(~hot * 1.0 + np.random.Generator(np.random.PCG64(3)).random(rows) * 0.9)
    kept = order[:TRAINING_CHAINS]
    new_row = np.full(rows, -1)
    new_row[kept] = np.arange(len(kept))
    own = new_row[row] >= 0
    at = (new_row[row[own]], place[own])
    shape = (len(kept), CHAIN_WORDS)
    laid, labels, real = np.zeros((*shape, slots.shape[1]), np.int64), np.zeros(shape), np.zeros(shape, bool)
    laid[at], labels[at], real[at] = slots[own], toxic[own], True
    return train(laid, labels, real)


def linked_marginals(odds: np.ndarray, real: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of the toxic state at each place, given the whole text.

    Texts lie over one or more rows in order; ``opens`` marks each text's first
    row and ``real`` its words. What a row does to the states around it is a
    2 x 2 matrix, so rows are passed over as a whole before each is worked
    through with what comes from both sides: where a text is cut changes nothing.
    """
    toxic = np.exp(np.clip(odds, -60, 60))
    step = np.where(opens[:, None, None], 1.0, np.exp(moves)), np.broadcast_to(np.exp(moves), (len(odds), 2, 2))
    through = np.broadcast_to(np.eye(2), (len(odds), 2, 2))
    for t in range(odds.shape[1]):
        after = through @ step[t > 0]
        after[:, :, 1] *= toxic[:, t, None]
        through = np.where(real[:, t, None, None], after / after.sum(axis=(1, 2), keepdims=True), through)

    number = np.arange(len(odds)) - np.maximum.accumulate(np.where(opens, np.arange(len(odds)), 0))
    order = np.argsort(number, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(number))[:-1])
    ahead, behind = np.ones((len(odds), 2)), np.ones((len(odds), 2))
    for rows in levels[1:]:
        ahead[rows] = np.einsum("ni,nij->nj", ahead[rows - 1], through[rows - 1])
        ahead[rows] /= ahead[rows].sum(axis=1, keepdims=True)
    for rows in levels[:0:-1]:
        behind[rows - 1] = np.einsum("nij,nj->ni", through[rows], behind[rows])
        behind[rows - 1] /= behind[rows - 1].sum(axis=1, keepdims=True)

    out = np.zeros(odds.shape)
    for t in range(odds.shape[1]):
        ahead = np.einsum("ni,nij->nj", ahead, step[t > 0])
        ahead[:, 1] *= toxic[:, t]
        ahead /= ahead.sum(axis=1, keepdims=True)
        out[:, t] = np.log(ahead[:, 1]) - np.log(ahead[:, 0])
    for t in range(odds.shape[1] - 1, -1, -1):
        out[:, t] += np.log(behind[:, 1]) - np.log(behind[:, 0])
        before = np.einsum("nij,nj->ni", step[t > 0], behind * np.stack([np.ones(len(odds)), toxic[:, t]], axis=1))
        behind = np.where(real[:, t, None], before / before.sum(axis=1, keepdims=True), behind)
    return out


def tag(words: Words, model: Model) -> np.ndarray:
    """The probability of each word to be toxic."""
    row, place = chains(words.first)
    if not len(row):
        return np.zeros(0)
    shape = (int(row[-1]) + 1, CHAIN_WORDS)
    odds, real, opens = np.zeros(shape), np.zeros(shape, bool), np.zeros(shape[0], bool)
    odds[row, place] = model.weights[features(words)].sum(axis=1)
    real[row, place] = True
    opens[row[words.first[:-1][np.diff(words.first) > 0]]] = True
    return _chance(linked_marginals(odds, real, opens, model.moves)[row, place])


def score_toxicity(docs: DataFrame, sample: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, spans`` per document: the highest word probability, and the toxic stretches.

    Spans are (start, end) in code points, ends exclusive, of neighbouring
    words with probability 0.5 or more. Null, empty and blank texts score 0 and
    have no spans. Repeated rows are scored each. Without labelled texts no
    word counts as toxic.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(sample))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def score(batch: pa.RecordBatch):
        for part in slices(batch, "text"):
            words = read_words(part.column("text"))
            chance = tag(words, model.value)
            scores, some = np.zeros(part.num_rows), np.flatnonzero(np.diff(words.first))
            if len(some):
                scores[some] = np.maximum.reduceat(chance, words.first[some])
            letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
            last = -2
            for word in np.flatnonzero(chance >= MIN_SCORE).tolist():
                doc = int(np.searchsorted(words.first, word, "right")) - 1
                base = letters[words.text_at[doc]]
                end = int(letters[words.end[word]] - base)
                if word == last + 1 and spans[doc]:
                    spans[doc][-1]["end"] = end
                else:
                    spans[doc].append({"start": int(letters[words.begin[word]] - base), "end": end})
                last = word
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, score, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels.toxic`` outside fold 0."""
    docs = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", SAMPLE_DOCS)
    return score_toxicity(docs, sample).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        "spans",
    )
