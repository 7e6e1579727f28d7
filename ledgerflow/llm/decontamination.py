"""Benchmark passages inside training documents.

Each benchmark item is looked for in windows of its own size. A window's
SimHash fingerprint is looked up block by block: two fingerprints that differ
in at most ``RADIUS`` bits differ in at most ``RADIUS // 8`` bits in one of
their eight bytes, so no fingerprint within the radius is missed. What is found
is confirmed by the weighted overlap of its word shingles. A window without any
shingle of an item has no overlap with it, so only windows around such shingles
are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import map_batches, read_table
from ledgerflow.llm.words import read_words, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# Overlap of 0.75 leaves about 11 of 64 bits different, 3 more or less; this is four times that spread away.
RADIUS = 23
# Items that are sent to the tasks at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 20_000
FILTER_SLOTS = 1 << 22

_BITS = np.arange(64, dtype=np.uint64)
_BYTE_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class Items(NamedTuple):
    """Benchmark items: their ids, shingles in order, sizes, fingerprints, and which items hold each shingle."""

    ids: list
    shingles: list[np.ndarray]
    prints: np.ndarray
    held: np.ndarray
    holder: np.ndarray
    slots: np.ndarray


def window_prints(values: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """SimHash fingerprints, as 8 bytes each, of the windows of ``size`` shingles at ``starts``.

    Each shingle votes once for each time it occurs.
    """
    votes = np.zeros((len(values) + 1, 64), np.int32)
    np.cumsum(((values[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    return np.packbits(votes[starts + size] > votes[starts], axis=1)


def weighted_overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger counts of all shingles of two windows."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(which[: len(a)], minlength=len(values))
    right = np.bincount(which[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def prepare_items(table: pa.Table) -> Items:
    """Index a bounded block of ``item_id, text``; items without words match nothing."""
    values, begins = shingles(read_words(table.column("text")), SHINGLE_WORDS)
    parts = [values[a:b] for a, b in zip(begins, begins[1:], strict=False)]
    prints = np.array([window_prints(p, len(p), np.zeros(1, np.int64))[0] if len(p) else np.zeros(8, np.uint8) for p in parts], np.uint8)
    order = np.argsort(values, kind="stable")
    slots = np.zeros(FILTER_SLOTS, bool)
    slots[(values & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)] = True
    holder = np.repeat(np.arange(len(parts)), np.diff(begins))[order]
    return Items(table.column("item_id").to_pylist(), parts, prints.reshape(-1, 8), values[order], holder, slots)


def close_prints(windows: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Windows whose fingerprint lies within the radius of an item's, found by their closest byte."""
    apart = _BYTE_ONES[windows ^ item]
    near = np.flatnonzero((apart <= RADIUS // 8).any(axis=1))
    return near[apart[near].sum(axis=1) <= RADIUS]


def search_text(values: np.ndarray, hits: np.ndarray, items: Items) -> Iterator[tuple[int, float, int, int]]:
    """Items found in one text: item, best similarity, and the first and last shingle of that window.

    ``hits`` are the places of shingles that some item holds.
    """
    lo, hi = np.searchsorted(items.held, values[hits]), np.searchsorted(items.held, values[hits], "right")
    pairs = [(item, place) for place, a, b in zip(hits.tolist(), lo, hi, strict=True) for item in set(items.holder[a:b].tolist())]
    places: dict[int, list[int]] = {}
    for item, place in pairs:
        places.setdefault(item, []).append(place)
    for item, at in places.items():
        size = len(items.shingles[item])
        if len(at) < SIMILARITY * size:
            continue  # too few common shingles in the whole text for any window to be similar
        fits = min(size, len(values))
        starts = np.unique(np.clip(np.add.outer(np.array(at), -np.arange(size)).ravel(), 0, len(values) - fits))
        first, last = int(starts[0]), int(starts[-1]) + fits
        near = starts[close_prints(window_prints(values[first:last], fits, starts - first), items.prints[item])]
        best = max(((weighted_overlap(values[s : s + fits], items.shingles[item]), -int(s)) for s in near), default=(0.0, 0))
        if best[0] >= SIMILARITY:
            yield item, best[0], -best[1], -best[1] + fits


def search_batch(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """Items found in several texts: the text's place, then as from ``search_text``."""
    values, begins = shingles(read_words(texts), SHINGLE_WORDS)
    hits = np.flatnonzero(items.slots[(values & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)])
    hits = hits[np.isin(values[hits], items.held)]
    owner = np.searchsorted(begins, hits, "right") - 1
    for doc in np.unique(owner).tolist():
        a, b = begins[doc], begins[doc + 1]
        for found in search_text(values[a:b], hits[owner == doc] - a, items):
            yield doc, *found


def item_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's ``Items`` in blocks of a fixed size, sent to every task."""
    items = benchmark.select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(prepare_items(part.toArrow()))


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, similarity, start_word, end_word`` for each benchmark item found in a document.

    ``benchmark`` has ``item_id, text``. The best window counts, the first of
    equal ones; its words are numbered from 0, the end exclusive. Null and
    empty texts hold nothing, on either side. Repeated rows are searched each.
    An item of one to four words, which clean texts may hold by chance, is found
    only where it is the whole document. The benchmark is read in blocks of a fixed number of items, with one pass
    over the documents for each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_types = [rows.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {id_types[0]}, item_id {id_types[1]}, similarity double, start_word int, end_word int"
    found = None
    for known in item_blocks(benchmark):

        def search(batch: pa.RecordBatch, known=known):
            for piece in slices(batch, "text"):
                out = list(search_batch(piece.column("text"), known.value))
                if out:
                    doc, item, likeness, first, last = zip(*out, strict=True)
                    ends = pa.array([x + SHINGLE_WORDS - 1 for x in last], pa.int32())
                    columns = [piece.column("doc_id").take(pa.array(doc)), pa.array([known.value.ids[i] for i in item]), pa.array(likeness), pa.array(first, pa.int32()), ends]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "start_word", "end_word"])

        hits = map_batches(rows, search, schema)
        found = hits if found is None else found.union(hits)
    return found


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``benchmark`` item found in any of the ``documents``."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that hold a benchmark item; all columns of the others pass through.

    Each row is judged by its own text, whatever its id.
    """
    for known in item_blocks(benchmark):

        def keep(batch: pa.RecordBatch, known=known):
            for piece in slices(batch, "text"):
                clean = np.ones(piece.num_rows, bool)
                clean[[found[0] for found in search_batch(piece.column("text"), known.value)]] = False
                yield piece.filter(pa.array(clean))

        docs = map_batches(docs, keep, docs.schema)
    return docs
