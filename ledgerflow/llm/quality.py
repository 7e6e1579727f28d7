"""Text quality by the votes of the nearest labelled documents in a latent space.

Terms are word shapes (case, length, ending, repetition) and pairs of
neighbouring shapes, which tell prose from menus, tables, shouting and noise in
any language. Singular value decomposition of the weighted term counts of a
sample of labelled documents gives the latent space. Every document is then
compared with every vector of that sample, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import fold, labelled_sample, map_batches, read_table
from ledgerflow.llm.words import Words, mix, read_words, slices

TERMS = 2048
DIMENSIONS = 48
# Labelled documents that span the latent space and vote, at most.
SAMPLE_DOCS = 3000
NEIGHBOURS = 15
MIN_SCORE = 0.3

_KINDS = np.full(256, 9, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 3
for _kind, _marks in enumerate((b".", b",;:", b"!?", b"|"), 4):
    _KINDS[list(_marks)] = _kind


def term_counts(words: Words) -> np.ndarray:
    """A row of term counts for each text."""
    n = len(words.first) - 1
    owner = np.repeat(np.arange(n), np.diff(words.first))
    if not len(owner):
        return np.zeros((n, TERMS), np.float32)
    size = words.end - words.begin
    second = words.data[np.minimum(words.begin + 1, words.end - 1)]
    again = np.zeros(len(owner), np.uint64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    shape = again
    for part in (_KINDS[words.data[words.begin]], _KINDS[second], _KINDS[words.data[words.end - 1]], np.digitize(size, [2, 4, 8, 16, 40])):
        shape = shape * np.uint64(10) + part.astype(np.uint64)
    pair = mix(shape[1:] * np.uint64(1_000_003) + shape[:-1])[owner[1:] == owner[:-1]]
    half = TERMS // 2
    counts = np.bincount(owner * TERMS + (mix(shape) % np.uint64(half)).astype(np.int64), minlength=n * TERMS)
    counts += np.bincount(owner[1:][owner[1:] == owner[:-1]] * TERMS + half + (pair % np.uint64(half)).astype(np.int64), minlength=n * TERMS)
    return counts.reshape(n, TERMS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _place(counts: np.ndarray, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors of texts in the latent space; a text without words is the zero vector."""
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * 100
    return _unit((np.log1p(share) * weights) @ axes)


def fit(sample: DataFrame) -> dict[str, np.ndarray]:
    """The latent space and the labelled vectors, from a bounded sample of ``text, label``."""

    def count(batch: pa.RecordBatch):
        for part in slices(batch, "text"):
            rows = np.minimum(term_counts(read_words(part.column("text"))), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), part.column("label")], ["counts", "label"])

    found = map_batches(sample.select("text", F.col("label").cast("int").alias("label")), count, "counts binary, label int").toPandas()
    if found.empty:
        # One vector that is like no text: every score is a half.
        found.loc[0] = [bytes(2 * TERMS), 0.5]
    counts = np.frombuffer(b"".join(found["counts"]), np.uint16).reshape(-1, TERMS).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    terms = np.log1p(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * 100) * weights
    values, axes = np.linalg.eigh(terms.T @ terms)
    axes = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    return {"weights": weights, "axes": axes, "vectors": _place(counts, weights, axes), "labels": found["label"].to_numpy(np.float32)}


def vote(places: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The mean label of the nearest vectors, weighted by cosine similarity; of all labels where nothing is similar."""
    likeness = places @ vectors.T
    k = min(NEIGHBOURS, len(vectors))
    near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(likeness, near, axis=1), 0) ** 4
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * labels[near]).sum(axis=1) / np.maximum(total, 1e-12), labels.mean())


def _scored_blocks(batch: pa.RecordBatch, text: str, known: dict) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a batch in blocks, each with its scores."""
    for part in slices(batch, text):
        for at in range(0, part.num_rows, 1000):
            block = part.slice(at, 1000)
            places = _place(term_counts(read_words(block.column(text))), known["weights"], known["axes"])
            yield block, np.clip(vote(places, known["vectors"], known["labels"]), 0, 1).astype(np.float64)


def score_quality(docs: DataFrame, sample: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` per document: how likely label 1 is, from 0 to 1.

    Only the text decides. Null and empty texts get the share of label 1 in
    the sample. Repeated rows are scored each. Without labelled texts every score
    is a half.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(sample))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def score(batch: pa.RecordBatch):
        for block, scores in _scored_blocks(batch, "text", model.value):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return map_batches(rows, score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels.quality`` outside fold 0."""
    docs = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "quality", SAMPLE_DOCS)
    return score_quality(docs, sample).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, labelled: DataFrame) -> DataFrame:
    """Drop documents whose score is under ``MIN_SCORE``; all columns of the others pass through.

    ``labelled`` holds the texts that ``labels`` refers to. Each row is judged
    by its own text, whatever its id.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(labelled, labels, "quality", SAMPLE_DOCS)))

    def keep(batch: pa.RecordBatch):
        for block, scores in _scored_blocks(batch, "text", model.value):
            yield block.filter(pa.array(scores >= MIN_SCORE))

    return map_batches(docs, keep, docs.schema)
