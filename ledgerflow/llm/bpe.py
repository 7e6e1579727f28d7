"""Byte-level BPE encoding and decoding by speculation and verification.

For each distinct word the longest vocabulary entries are taken from left to
right. That guess equals the merge result exactly when every token is itself a
merge result and no merge would have crossed any border between neighbours;
both are checked on whole arrays. Only words that fail are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from ledgerflow.llm.tables import map_batches, read_table
from ledgerflow.llm.words import slices

# How byte-level vocabularies split text before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Above these, Unicode versions disagree on which characters are letters; the tokenizers library then splits the text.
UNSETTLED = re.compile("[^\x00-՗ -⁯]")
UNEVEN_SPACE = re.compile(r" (?:\s|$)|^\s")
# Encoded words that a Python worker remembers at most.
REMEMBERED_WORDS = 200_000
NEVER = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizers JSON file's text."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model, added = parts["model"], parts.get("added_tokens") or []
        if model["type"] != "BPE" or (parts.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or parts.get("normalizer"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens with strip or word options are not supported")
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in added}
        own = {token: i for token, i in model["vocab"].items() if token not in self.added}
        self.ids = {bytes(letters[c] for c in token): i for token, i in own.items()}
        self.size = max([*own.values(), *self.added.values()]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(own[a], own[b], own[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.rank = np.full(self.size, -1)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.rank[pairs[:, 2]] = np.arange(len(pairs))
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.merge_order = np.argsort(keys)
        self.merge_keys = keys[self.merge_order]
        self.made = pairs[:, 2]
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)])
        self.stable = self._stable(self.made)
        self.remembered: dict[str, bytes] = {}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds vocabulary entries in a text."""
        finder = ahocorasick.Automaton()
        for token, i in self.ids.items():
            finder.add_word(token.decode("latin-1"), i)
        finder.make_automaton()
        return finder

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_order[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins the last parts of ``a`` to the first parts of ``b`` (before merge ``until``).

        A part can merge across the border from when it exists until its own
        token takes it in; of equal merges the one further left goes first.
        """
        fine = np.ones(len(a), bool)
        until = np.full(len(a), NEVER) if until is None else until
        rows, x, x_until = np.arange(len(a)), a, until
        while len(rows):
            inner, y, y_until, x_in, limit = rows, b[rows], until[rows], x, x_until
            while len(inner):
                rank = self._pair_rank(x_in, y)
                fine[inner[(rank < limit) & (rank <= y_until) & (rank < until[inner])]] = False
                go = self.left[y] >= 0
                inner, y_until, y, x_in, limit = inner[go], self.rank[y][go], self.left[y][go], x_in[go], limit[go]
            go = self.right[x] >= 0
            rows, x_until, x = rows[go], self.rank[x][go], self.right[x][go]
        return fine

    def _stable(self, made: np.ndarray) -> np.ndarray:
        """Which tokens come out of merging their own bytes."""
        stable = np.ones(self.size, bool)
        stable[made] = self.apart(self.left[made], self.right[made], self.rank[made])
        for token in made:
            stable[token] &= stable[self.left[token]] & stable[self.right[token]]
        return stable

    def guess(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Take the longest vocabulary entry of each word again and again; returns tokens and the word of each."""
        line = "\u0100".join([word.decode("latin-1") for word in words])  # no byte reads as this letter
        found = np.fromiter(chain.from_iterable(self.finder.iter_long(line)), np.int64).reshape(-1, 2)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        return found[:, 1], np.searchsorted(ends, found[:, 0], "right")

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of all words, each in rank order and leftmost first; returns tokens and the word of each."""
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done = []
        while len(tokens):
            rank = np.full(len(tokens), NEVER)
            near = np.flatnonzero(owner[1:] == owner[:-1])
            rank[near] = self._pair_rank(tokens[near], tokens[near + 1])
            begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(tokens))))
            open_ = best < NEVER
            done.append((tokens[~open_], owner[~open_]))
            tokens, owner, hit, best = tokens[open_], owner[open_], (rank == best)[open_], best[open_]
            at = np.flatnonzero(hit)
            run = np.cumsum(np.concatenate([[0], np.diff(at) > 1]))[: len(at)]
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]  # of overlapping pairs every other one merges
            tokens[at] = self.made[best[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            tokens, owner = tokens[keep], owner[keep]
        tokens, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, which has at least one byte, as the bytes of 32-bit integers."""
        if not words:
            return []
        tokens, owner = self.guess(words)
        wrong = np.zeros(len(words), bool)
        wrong[owner[~self.stable[tokens]]] = True
        border = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[border] * self.size + tokens[border + 1], return_inverse=True)
        wrong[owner[border[~self.apart(pairs // self.size, pairs % self.size)[which]]]] = True
        failed = np.flatnonzero(wrong)
        if len(failed):
            right = ~wrong[owner]
            merged, word = self.merge([words[k] for k in failed])
            tokens, owner = np.concatenate([tokens[right], merged]), np.concatenate([owner[right], failed[word]])
            order = np.argsort(owner, kind="stable")
            tokens, owner = tokens[order], owner[order]
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        flat = tokens.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks of text that begin where a word begins, and remember them; an added token is a chunk of its own."""
        self.remembered |= {token: np.int32(i).tobytes() for token, i in self.added.items()}
        chunks = [chunk for chunk in chunks if chunk not in self.added]
        plain = [c for c in chunks if c[c[0] == " " :].isalpha() and not UNSETTLED.search(c)]
        mixed = [WORD.findall(c) for c in set(chunks).difference(plain)]
        words = list(set(chain(plain, *mixed)))
        known = dict(zip(words, self.encode_words([w.encode() for w in words]), strict=True))
        self.remembered |= known
        for parts in mixed:
            self.remembered["".join(parts)] = b"".join([known[w] for w in parts])

    def _chunks(self, text: str) -> list[str]:
        """Cut a text into chunks that encode on their own: before single spaces where spacing is plain, else word by word."""
        if UNSETTLED.search(text):
            found = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
            return [text[a:b] for _, (a, b) in found]
        if UNEVEN_SPACE.search(text):
            return WORD.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as the bytes of 32-bit integers."""
        stops = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        cut = []
        for text in texts:
            pieces = stops.split(text) if stops and stops.search(text) else [text]
            cut.append([c for piece in pieces if piece for c in ([piece] if piece in self.added else self._chunks(piece))])
        new = set().union(*cut).difference(self.remembered)
        if len(self.remembered) + len(new) > REMEMBERED_WORDS:
            self.remembered.clear()
            new = set().union(*cut)
        self._learn(list(new))
        return [b"".join(map(self.remembered.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=2)
def token_texts(spec: str) -> dict[int, bytes]:
    """The bytes of each token of a vocabulary file's text."""
    parts, letters = json.loads(spec), byte_letters()
    added = {t["id"]: t["content"].encode() for t in parts.get("added_tokens") or []}
    return {i: bytes(map(letters.__getitem__, token)) for token, i in parts["model"]["vocab"].items() if i not in added} | added


def decode(ids: np.ndarray, texts: dict[int, bytes]) -> str:
    """The text of token ids; broken UTF-8 gives replacement characters."""
    return b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """The vocabulary of a file's text, built once per Python worker."""
    return Vocabulary(spec)


def read_spec(spark: SparkSession, vocabulary_file: str | None = None):
    """Broadcast a vocabulary file (a few MB); by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_texts(docs: DataFrame, spec, doc_id: str = "doc_id", text: str = "text", decoded: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) per document; added tokens' strings in a text give their ids.

    A null or empty text gives an empty array; repeated rows are encoded each.
    With ``decoded``, a column of that name holds the text that the ids decode
    to; the same Python worker then does both, which halves the workers and
    vocabularies that an executor holds.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches):
        known = vocabulary(spec.value)
        for part in (part for batch in batches if batch.num_rows for part in slices(batch, "text")):
            encoded = known.encode(part.column("text").fill_null("").to_pylist())
            columns = {"doc_id": part.column("doc_id"), "ids": _id_lists(encoded)}
            if decoded:
                texts = token_texts(spec.value)
                columns[decoded] = pa.array([decode(np.frombuffer(ids, np.int32), texts) for ids in encoded], pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        # The worker lives on for other stages, which need the memory.
        known.remembered.clear()
        pa.default_memory_pool().release_unused()

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(encode, f"{schema}, `{decoded}` string" if decoded else schema)


def decode_ids(encoded: DataFrame, spec, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, decoded from ``ids``, to every row; null ids give an empty text."""

    def run(batch: pa.RecordBatch):
        known = token_texts(spec.value)
        column = batch.column(ids)
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        texts = [decode(values[a:b], known) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_batches(encoded, run, f"{fields}, `{text}` string")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every whole text of ``documents`` and decode it again: token count, digest of the ids, digest of the decoded text."""
    spec = read_spec(spark, vocabulary_file)
    decoded = encode_texts(read_table(spark, tables_dir, "documents"), spec, decoded="text")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
