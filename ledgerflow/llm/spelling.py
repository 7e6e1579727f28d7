"""Group spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words have letter counts whose squared distance is at most two,
and all distances within a block of words come from one matrix product of its
counts; what passes is compared letter by letter.

One edit leaves the first or the second half of a word as it is, so only words
of equal or adjacent length that share a half meet in a block. A half that very many words
share is cut into blocks that are compared two by two, in tasks of their own.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import cut_lineage

# Basic Latin letters and the letters of the Latin-1 block.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHORTEST = 7
LEAST_COUNT = 2
# A word's form is more frequent by this factor.
FORM_FACTOR = 10
# Distinct words that a task adds up at once, and words in a block.
WORDS_AT_ONCE = 1 << 18
BLOCK_WORDS = 1024
# Rows of small cells that are compared in one matrix.
SHARED_ROWS = 256
# Letters are counted in so many columns; letters that share one only bring counts closer.
COUNT_COLUMNS = 64


def word_counts(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all words of at least ``shortest`` letters that occur ``least`` times or more over all texts.

    Words are longest runs of letters, with A-Z in lower case. Each task first
    adds up its own.
    """

    def rows(counts):
        words = list(counts)
        for at in range(0, len(words), 100_000):
            part = words[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([counts[w] for w in part], pa.int64())], ["word", "n"])

    def run(batches):
        counts = Counter()
        for batch in batches:
            for body in batch.column(0):
                body = body.as_py()
                if body:
                    counts.update(w for w in WORD.findall(body.translate(LOWER)) if len(w) >= shortest)
                if len(counts) >= WORDS_AT_ONCE:
                    yield from rows(counts)
                    counts = Counter()
        yield from rows(counts)

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter, from its code points (rows padded with 0)."""
    at, place = np.nonzero(codes)
    cells = at * COUNT_COLUMNS + codes[at, place] % COUNT_COLUMNS
    return np.bincount(cells, minlength=len(codes) * COUNT_COLUMNS).reshape(-1, COUNT_COLUMNS).astype(np.float32)


def near_pairs(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of words of a block that differ by exactly one edit, the shorter word first."""
    counts = letter_counts(codes)
    squares = (counts * counts).sum(axis=1)
    distance = squares[:, None] + squares[None, :] - 2 * (counts @ counts.T)
    longer = lengths[None, :] - lengths[:, None]
    a, b = np.nonzero((distance <= 2) & ((longer == 1) | ((longer == 0) & (np.arange(len(codes))[:, None] < np.arange(len(codes))))))
    # The letters before the first difference and after the last one make up the shorter word but for the edited letter.
    short, long = codes[a], codes[b]
    width = codes.shape[1]
    first = np.where((short != long).any(axis=1), (short != long).argmax(axis=1), width)
    same = lengths[a] == lengths[b]
    # After the edit both words go on alike, the longer one a letter later.
    beyond = np.arange(width)[None, :] > first[:, None]
    later = np.concatenate([long[:, 1:], np.zeros((len(long), 1), long.dtype)], axis=1)
    replaced = ~((short != long) & beyond).any(axis=1) & (first < width)
    inserted = ~((short != later) & (beyond | (np.arange(width)[None, :] == first[:, None]))).any(axis=1)
    found = np.where(same, replaced, inserted)
    return a[found], b[found]


def _blocks(words: DataFrame) -> DataFrame:
    """``least, side, half, i, j, own, word, n``: words meet in the cells named by the first five.

    ``least`` is the length of the shorter word of a pair, and ``own`` the
    block of a word; a cell with i = j compares a block's words with each other.
    """
    size = F.length("word")
    # A pair is looked for at the length of its shorter word; a word is the shorter or the longer one.
    least = F.explode(F.array(size, size - 1)).alias("least")
    keyed = words.select("word", "n", least)
    head, tail = F.floor(F.col("least") / 2).cast("int"), F.ceil(F.col("least") / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.left("word", head).alias("half")), F.struct(F.lit(1).alias("side"), F.right("word", tail).alias("half"))))
    keyed = keyed.select("word", "n", "least", halves.alias("at")).select("word", "n", "least", "at.side", "at.half")
    key = ["least", "side", "half"]
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("members"), F.min(F.length("word")).alias("shortest"))
    shared = shared.where((F.col("members") > 1) & (F.col("shortest") == F.col("least"))).drop("shortest")
    blocks = F.ceil(F.col("members") / BLOCK_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    dealt = keyed.join(shared, key).select(*key, "word", "n", own.alias("own"), F.explode(meets).alias("cell"))
    return dealt.select(*key, "cell.i", "cell.j", "own", "word", "n")


def _near_rows(rows: pa.Table, new_cell: np.ndarray) -> pa.RecordBatch:
    """Near words among the members of each cell, both ways round."""
    cell = np.cumsum(new_cell)
    text = np.array(rows["word"].to_pylist())
    codes = text.view(np.uint32).reshape(len(text), -1)
    lengths = (codes != 0).sum(axis=1)
    a, b = near_pairs(codes, lengths)
    least, side, own, i, j = (rows[c].to_numpy() for c in ("least", "side", "own", "i", "j"))
    keep = (cell[a] == cell[b]) & (lengths[a] == least[a]) & ((i[a] == j[a]) | (own[a] != own[b]))
    # Pairs that share both halves are found by the first one.
    head = np.arange(codes.shape[1])[None, :] < (least[a] // 2)[:, None]
    keep &= (side[a] == 0) | ((codes[a] != codes[b]) & head).any(axis=1)
    a, b = a[keep], b[keep]
    word, n = rows["word"].combine_chunks(), rows["n"].combine_chunks()
    one, two = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
    return pa.RecordBatch.from_arrays([word.take(one), word.take(two), n.take(two)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every near word of each word, from ``word, n``."""
    cells = ["least", "side", "half", "i", "j"]

    def compare(rows: pa.Table, last: bool):
        """Compare all cells that have ended; gives the results and the rows that are left."""
        new = np.ones(rows.num_rows, bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in (rows[name].to_numpy() for name in cells)], axis=0)
        starts = [*np.flatnonzero(new).tolist(), *([rows.num_rows] if last else [])]
        done, begin = [], 0
        # Small cells share a matrix.
        for at, end in enumerate(starts):
            if end > begin and (end - begin >= SHARED_ROWS or at == len(starts) - 1):
                done.append(_near_rows(rows.slice(begin, end - begin), new[begin:end]))
                begin = end
        return done, rows.slice(begin)

    def run(batches):
        rows = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rows, table]) if rows else table
            if rows.num_rows >= 4 * BLOCK_WORDS:
                done, rows = compare(rows, last=False)
                yield from done
        if rows:
            yield from compare(rows, last=True)[0]

    ordered = _blocks(words).repartition(*cells).sortWithinPartitions(*cells)
    return ordered.mapInArrow(run, "word string, near string, near_n long")


def variant_groups(words: DataFrame) -> DataFrame:
    """The standard form of each word: ``word, form, root, n, n_near, form_n`` from ``word, n``.

    A word's form is its most frequent near word (ties: the first in code-point
    order) if that is at least ten times as frequent, else null. ``root`` is
    the form's form and so on; a word without a form is its own root.
    """
    words = cut_lineage(words)
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = words.join(best, "word", "left")
    has_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    forms = near.select(
        "word",
        F.when(has_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    forms = cut_lineage(forms)
    # Each step doubles how far roots have been followed; every form is ten times as frequent, so few steps do.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = cut_lineage(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        roots = further.drop("beyond")
        if not further.where("beyond is not null").limit(1).count():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
