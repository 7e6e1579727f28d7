"""Katz backoff language model over words, scored on whole documents.

Every word has a context of its own: the probability of a word given the one
before it comes from the counts of all word pairs, discounted after Good and
Turing; what that frees goes to the words never seen there, in proportion to
their own discounted counts. Words never seen at all share what discounting
those frees, so every level sums to 1.

All pairs are shuffled once, packed in blocks, to the bucket of their context.
A bucket counts its pairs and writes what scoring needs to a table: counts per
context, counts per document, and the contexts where a document backs off.
Contexts too large for a bucket are spread over all of them, and their counts
are added up from that table. Every task holds the counts of the most frequent
words and pairs, a fixed number; rarer words are joined with the word table.
Where a count is looked up changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import fold, read_table
from ledgerflow.llm.words import Words, mix, read_words, slices
from ledgerflow.workspace import new_folder

# Words whose counts every task holds; all others are joined.
HELD_ROWS = 1 << 20
# Pairs that make up more than this share of all are counted first and held by every task.
HOT_SHARE = 1 / 4096
# Words that a task packs at once.
WORDS_AT_ONCE = 1 << 21
# Text whose pairs fill one bucket.
BUCKET_BYTES = 8 << 20
# Counts up to this are discounted.
DISCOUNTED = 5
FOLDS, HELD_OUT_FOLD = 7, 2
# Stands for the end of a text, and as a context for the start of one.
END = np.uint64(0x5EED0FE17D00C5)
# How many pairs have each count from 1; one more than is discounted.
TIMES = [f"times_{r}" for r in range(1, DISCOUNTED + 2)]


class Held(NamedTuple):
    """Sorted hashes and their counts; ``starts`` says where each value of the leading bits begins."""

    keys: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, the number of held keys for those not held."""
        size = len(self.keys)
        if not size:
            return np.zeros(len(keys), np.int64)
        # Hashes are spread evenly, so few steps lead from the start to the key.
        at = self.starts[keys >> np.uint64(65 - len(self.starts).bit_length())].astype(np.int64)
        left = np.flatnonzero(at < size)
        while len(left):
            left = left[self.keys[at[left]] < keys[left]]
            at[left] += 1
            left = left[at[left] < size]
        at[self.keys[np.minimum(at, size - 1)] != keys] = size
        return at

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for those not held."""
        return np.append(self.counts, 0)[self.places(keys)]


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text followed by its end, and where each text begins."""
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def contexts(hashes: np.ndarray) -> np.ndarray:
    """The word before each word; before the first of a text stands the end of another."""
    return np.concatenate([[END], hashes[:-1]]) if len(hashes) else hashes


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair."""
    return mix(before * np.uint64(3) + words)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Katz's Good-Turing discount ratios for counts 1 to ``DISCOUNTED``.

    ``count_of_counts[r]`` is how many events occur r times. Where the estimate
    is no proper discount, as in small samples, half an event is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(count_of_counts.astype(float), 1e-9)
    cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
    ratio = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if cut != 1 else np.zeros(len(r))
    return np.where((ratio > 0) & (ratio < 1), ratio, 1 - 0.5 / r)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts, ends included; each task first adds up its own."""

    def run(batches):
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            hashes = [words, *(with_ends(read_words(p.column("text")))[0] for p in slices(batch, "text"))]
            words, which = np.unique(np.concatenate(hashes), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, np.ones(len(which) - len(counts), np.int64)]), len(words)).astype(np.int64)
        for at in range(0, len(words), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(words[part].view(np.int64)), pa.array(counts[part])], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pairs_among(texts: DataFrame, some: np.ndarray) -> DataFrame:
    """``before, word, n``: how often each of ``some`` words (sorted) follows each other one; tasks first add up their own."""

    def run(batches):
        held = hold(some, np.ones(len(some), np.int64))
        keys, counts, size = np.zeros(0, np.int64), np.zeros(0, np.int64), len(some)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = with_ends(read_words(part.column("text")))[0]
                at = held.places(np.concatenate([[END], hashes]))
                known = (at[:-1] < size) & (at[1:] < size)
                new, times = np.unique((at[:-1] * size + at[1:])[known], return_counts=True)
                keys, which = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(which, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        before, word = (some[at] for at in np.divmod(keys, max(size, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(before.view(np.int64)), pa.array(word.view(np.int64)), pa.array(counts)], ["before", "word", "n"])

    return texts.select("text").mapInArrow(run, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def _histogram(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct counts in order, and how many rows have each."""
    rows = counts.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).toArrow().sort_by("n")
    return rows.column("n").to_numpy(), rows.column("rows").to_numpy()


def _ratios(histogram: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Discount ratios by count; the first entry is unused."""
    sizes = np.bincount(np.minimum(histogram[0], DISCOUNTED + 2), histogram[1], DISCOUNTED + 3)
    return np.concatenate([[1.0], discounts(sizes)])


def _most_frequent(counts: DataFrame, histogram: tuple[np.ndarray, np.ndarray], limit: int) -> DataFrame:
    """The rows with the highest counts, at most ``limit``; of equal counts all or none."""
    n, rows = histogram
    least = n[np.cumsum(rows[::-1])[::-1] <= limit]
    return counts.where(F.col("n") >= (int(least[0]) if len(least) else (1 << 62)))


def _discounted(n: Column, ratios: np.ndarray) -> Column:
    return n * F.when(n <= DISCOUNTED, F.get(F.array(*map(F.lit, ratios.tolist())), n.cast("int"))).otherwise(1.0)


def hold(keys: np.ndarray, counts: np.ndarray) -> Held:
    """Sort keys and their counts for look-ups."""
    order = np.argsort(keys)
    keys = keys[order]
    bits = len(keys).bit_length() + 1
    leading = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return Held(keys, counts[order], np.searchsorted(keys, leading).astype(np.int32))


def _pack(columns: np.ndarray) -> bytes:
    """Compress rows of 32-bit numbers, the bytes of equal weight together."""
    planes = columns.astype(np.uint32).view(np.uint8).reshape(*columns.shape, 4).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, rows * size * 4, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(rows, 4, size).transpose(0, 2, 1)).view(np.uint32)[:, :, 0].astype(np.int64)


def pack_pairs(rows: DataFrame, model, buckets: int, train_tokens: int) -> DataFrame:
    """All pairs of the texts but the hot ones, in blocks of one bucket each.

    ``rows`` has ``doc_id, text, learn, scored``. A block lists its documents;
    each pair names its document and two held words by place. Words that are
    not held follow as hashes.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def blocks(parts: list[pa.RecordBatch], hashes: list[np.ndarray], sizes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held, hot = model.value
        docs = pa.Table.from_batches(parts).select(["doc_id", "learn", "scored"]).combine_chunks()
        words = np.concatenate([[END], *hashes])
        place, doc = held.places(words), np.repeat(np.arange(docs.num_rows), np.concatenate(sizes))
        pairs = pair_keys(words[:-1], words[1:])
        open_ = np.flatnonzero(hot.find(pairs) == 0)
        # Contexts that would fill a quarter of a bucket are dealt to all buckets, pair by pair.
        wide = np.append(held.counts, 0)[place[:-1]] * 4.0 * buckets > train_tokens
        key = np.where(wide, pairs, mix(words[:-1] + np.uint64(1)))[open_]
        order = np.argsort(key)
        bucket, open_ = ((key[order] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), open_[order]
        cuts = [*_runs(bucket).tolist(), len(bucket)] if len(bucket) else []
        for a, b in zip(cuts, cuts[1:], strict=False):
            at = open_[a:b]
            own, which = np.unique(doc[at], return_inverse=True)
            both = np.stack([at, at + 1])
            codes = place[both]
            some = docs.take(pa.array(own))
            flags = [some.column(c).to_numpy().astype(np.uint8).tobytes() for c in ("learn", "scored")]
            ids = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), some.column("doc_id").combine_chunks())
            packed = [_pack(np.concatenate([which[None, :], codes])), words[both[codes == len(held.keys)]].tobytes()]
            values = [pa.array([int(bucket[a])], pa.int32()), pa.array([b - a], pa.int32()), ids, *(pa.array([x], pa.binary()) for x in (*flags, *packed))]
            yield pa.RecordBatch.from_arrays(values, ["bucket", "size", "ids", "learn", "scored", "pairs", "others"])

    def run(batches):
        chunk, size = ([], [], []), 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = with_ends(read_words(part.column("text")))
                for whole, new in zip(chunk, (part, hashes, np.diff(first)), strict=True):
                    whole.append(new)
                size += len(hashes)
                if size >= WORDS_AT_ONCE:
                    yield from blocks(*chunk)
                    chunk, size = ([], [], []), 0
        if size:
            yield from blocks(*chunk)

    return rows.mapInArrow(run, f"bucket int, size int, ids array<{id_type}>, learn binary, scored binary, pairs binary, others binary")


def count_pairs(blocks: DataFrame, model, id_type: str, word_ratios: np.ndarray, mass: float) -> DataFrame:
    """Count the pairs of each bucket and list what scoring needs, as rows of several kinds.

    - ``context``: how many followers of ``before`` have each count, and the share of all words that held ones make up;
    - ``follower``: a follower ``word`` of ``before`` that is not held;
    - ``document``: how many pairs of ``doc_id`` have each count, and the sum of the logarithms known so far;
    - ``backoff``: a pair of ``doc_id`` never seen after ``before``;
    - ``rare``: a ``word`` of ``doc_id`` that is not held; ``times_1`` is 1 if its pair was never seen.
    """
    schema = f"kind string, doc_id {id_type}, before long, word long, {', '.join(f'{t} int' for t in TIMES)}, value double"

    def run(table: pa.Table) -> pa.Table:
        held, _ = model.value
        table = table.combine_chunks()
        ids = table.column("ids").combine_chunks().flatten()
        learn, scored = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint8).astype(bool) for c in ("learn", "scored"))
        docs, codes, hashes, start = [], [], [], 0
        for size, packed, others, own in zip(*(table.column(c).to_pylist() for c in ("size", "pairs", "others", "learn")), strict=True):
            block = _unpack(packed, 3, size)
            full = np.append(held.keys, np.uint64(0))[block[1:]]
            full[block[1:] == len(held.keys)] = np.frombuffer(others, np.uint64)
            docs.append(block[0] + start)
            codes.append(block[2])
            hashes.append(full)
            start += len(own)
        doc, code, (before, word) = np.concatenate(docs), np.concatenate(codes), np.concatenate(hashes, axis=1)
        # A bucket's columns are the most that a task holds, so their parts go first.
        del docs, codes, hashes, full, block
        order = np.argsort(pair_keys(before, word))
        doc, code, before, word = doc[order], code[order], before[order], word[order]
        begin = _runs(before, word)
        counts = np.add.reduceat(learn[doc].astype(np.int64), begin)
        n = np.repeat(counts, np.diff(np.append(begin, len(doc))))
        own_counts = np.append(held.counts, 0)
        shares = own_counts * np.where(own_counts <= DISCOUNTED, word_ratios[np.minimum(own_counts, DISCOUNTED)], 1.0) / mass
        rare = code == len(held.keys)

        def rows(kind: str, size: int, **columns) -> pa.Table:
            arrays = {"kind": pa.array([kind]).take(pa.array(np.zeros(size, np.int64)))}
            for name, like in (("doc_id", ids.type), ("before", pa.int64()), ("word", pa.int64()), *((t, pa.int32()) for t in TIMES), ("value", pa.float64())):
                given = columns.get(name)
                if isinstance(given, np.ndarray):
                    given = pa.array(given.view(np.int64) if given.dtype == np.uint64 else given).cast(like)
                arrays[name] = pa.nulls(size, like) if given is None else given
            return pa.table(arrays)

        def by_count(owner: np.ndarray, n: np.ndarray, size: int) -> dict:
            return {t: np.bincount(owner[n == r], minlength=size) for r, t in enumerate(TIMES, 1)}

        pair = begin[counts > 0]
        context, which = np.unique(before[pair], return_inverse=True)
        found = [rows("context", len(context), before=context, value=np.bincount(which, shares[code[pair]], len(context)), **by_count(which, n[pair], len(context)))]
        unheld = pair[rare[pair]]
        found.append(rows("follower", len(unheld), before=before[unheld], word=word[unheld]))

        asked = np.flatnonzero(scored[doc])
        logs = np.log10(np.maximum(n[asked], 1))
        backs = n[asked] == 0
        logs[backs] = np.log10(np.where(rare[asked], 1.0, shares[code[asked]]))[backs]
        some, which = np.unique(doc[asked], return_inverse=True)
        found.append(rows("document", len(some), doc_id=ids.take(pa.array(some)), value=np.bincount(which, logs, len(some)), **by_count(which, n[asked], len(some))))
        back, odd = asked[backs], asked[rare[asked]]
        found.append(rows("backoff", len(back), doc_id=ids.take(pa.array(doc[back])), before=before[back]))
        found.append(rows("rare", len(odd), doc_id=ids.take(pa.array(doc[odd])), word=word[odd], times_1=(n[odd] == 0).astype(np.int64)))
        return pa.concat_tables(found)

    return blocks.groupBy("bucket").applyInArrow(run, schema)


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text", held_rows: int = HELD_ROWS) -> DataFrame:
    """Log10 probability of each document's text under a model learnt from the texts of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is that of single words with one added to every count.
    Null and empty texts consist of their end alone. Rows that repeat an id are
    scored together; with no training text every word is unknown. Counts are
    written to the cluster's shared checkpoint folder.
    """
    asked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(False).alias("learn"), F.lit(True).alias("scored"))
    learnt = training.select(F.lit(None).cast(asked.schema["doc_id"].dataType).alias("doc_id"), F.col(text).alias("text"), F.lit(True).alias("learn"), F.lit(False).alias("scored"))
    return score_rows(asked.union(learnt), held_rows)


def score_rows(rows: DataFrame, held_rows: int = HELD_ROWS) -> DataFrame:
    """As ``score_texts``, for ``doc_id, text, learn, scored``: rows to learn from, rows to score, or both at once."""
    spark = rows.sparkSession
    id_type = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.where("learn").select("text")
    folder = new_folder(spark, "word-counts")
    word_counts(texts).write.parquet(folder)
    words = spark.read.parquet(folder)

    n, rows_of_n = word_sizes = _histogram(words)
    word_ratios = _ratios(word_sizes)
    train_tokens, vocabulary = int((n * rows_of_n).sum()), int(rows_of_n.sum())
    spread = float(np.log10(train_tokens + vocabulary + 1))
    kept = float((n * rows_of_n * np.where(n <= DISCOUNTED, word_ratios[np.minimum(n, DISCOUNTED)], 1.0)).sum())
    # An unseen event always counts as half an event, also where nothing is discounted.
    mass = train_tokens + 0.5
    unseen = (mass - kept) / mass

    common = _most_frequent(words, word_sizes, held_rows).toArrow()
    held = hold(common.column("word").to_numpy().view(np.uint64), common.column("n").to_numpy())
    # Both words of a hot pair are as frequent as the pair, so there are few to try.
    least = int(train_tokens * HOT_SHARE)
    hot = pairs_among(texts, held.keys[held.counts > least]).where(F.col("n") > least).toArrow()
    before, after = (hot.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
    model = spark.sparkContext.broadcast((held, hold(pair_keys(before, after), hot.column("n").to_numpy())))

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = new_folder(spark, "word-pairs")
    blocks = pack_pairs(rows, model, size // BUCKET_BYTES + 1, train_tokens)
    count_pairs(blocks, model, id_type, word_ratios, mass).write.parquet(folder)
    found = spark.read.parquet(folder)

    share = (_discounted(F.col("n"), word_ratios) / mass).alias("value")
    counts = found.where("kind = 'context'").select("before", *TIMES, "value")
    hot = hot.append_column("own", pa.array(held.find(after)))
    times = [(F.col("n") == r).cast("int").alias(t) for r, t in enumerate(TIMES, 1)]
    hot_pairs = spark.createDataFrame(hot, "before long, word long, n long, own long")
    counts = counts.union(hot_pairs.select("before", *times, _discounted(F.col("own"), word_ratios) / mass))
    pair_sizes = counts.agg(*(F.sum(t) for t in TIMES)).first()
    pair_ratios = np.concatenate([[1.0], discounts(np.array([0, *(x or 0 for x in pair_sizes)]))])

    # What a context leaves to unseen words, over the share these have among all words; both times the context's mass.
    followers = found.where("kind = 'follower'").select("before", "word").join(words, "word").select("before", *(F.lit(0).alias(t) for t in TIMES), share)
    freed = sum(F.sum(t) * float(r * (1 - pair_ratios[r])) for r, t in enumerate(TIMES[:DISCOUNTED], 1))
    backoff = counts.union(followers).groupBy("before").agg(F.log10((freed + 0.5) / (1 - F.sum("value"))).alias("backoff"))
    pair_logs = np.log10(pair_ratios)

    def score_held(batches):
        held_words, held_pairs = model.value
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = with_ends(read_words(part.column("text")))
                own = held_words.find(hashes)
                both = held_pairs.find(pair_keys(contexts(hashes), hashes))
                steps = np.where(both > 0, np.log10(np.maximum(both, 1)) + np.where(both <= DISCOUNTED, pair_logs[np.minimum(both, DISCOUNTED)], 0), 0)
                steps -= np.where(own > 0, np.log10(own + 0.5), 0)
                sums = [np.add.reduceat(x, first[:-1]) for x in ((own > 0).astype(np.int64), np.log10(own + 1), steps)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, (np.diff(first), *sums))], ["doc_id", "n_tokens", "n_known", "base", "score"])

    def scores(df: DataFrame, score: Column, n_known: Column | None = None, base: Column | None = None) -> DataFrame:
        zero = F.lit(0).cast("long")
        return df.select("doc_id", zero.alias("n_tokens"), (zero if n_known is None else n_known).alias("n_known"), (F.lit(0.0) if base is None else base).alias("base"), score.alias("score"))

    own = rows.where("scored").select("doc_id", "text").mapInArrow(score_held, f"doc_id {id_type}, n_tokens long, n_known long, base double, score double")
    seen = scores(found.where("kind = 'document'"), sum((F.col(t) * float(pair_logs[r]) for r, t in enumerate(TIMES[:DISCOUNTED], 1)), F.col("value")))
    # After an unknown word all words have their own shares.
    backed = scores(found.where("kind = 'backoff'").select("doc_id", "before").join(backoff, "before", "left"), F.coalesce("backoff", F.lit(0.0)))
    rare = found.where("kind = 'rare'").select("doc_id", "word", "times_1").join(words, "word", "left")
    rare = scores(
        rare,
        F.when(F.col("times_1") == 1, F.log10(F.coalesce(share, F.lit(unseen)))).otherwise(0.0) - F.coalesce(F.log10(F.col("n") + 0.5), F.lit(0.0)),
        F.col("n").isNotNull().cast("long"),
        F.coalesce(F.log10(F.col("n") + 1), F.lit(0.0)),
    )
    total = own.union(seen).union(backed).union(rare).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    return total.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * spread).alias("base_score"),
        "score",
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a model learnt from those outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    scores = score_rows(docs.select("doc_id", "text", (~held_out).alias("learn"), F.lit(True).alias("scored")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
