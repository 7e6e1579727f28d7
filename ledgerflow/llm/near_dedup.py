"""Near-duplicate documents by min-max hashing.

Documents are sets of word shingles. Each hash permutation gives two signature
values, its minimum and its maximum, so half the evaluations fill a signature.
Documents that agree on a whole band of values are candidates; candidates are
then compared on their full sets, and documents linked directly or through
others form a group.

The steps, each a Spark job over compact rows: sketch every text once; keep one
document per distinct set; chain candidates into families; compare the members
of each family; chain the confirmed links into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.tables import cut_lineage, map_batches, number_rows, read_table, shuffled
from ledgerflow.llm.words import distinct_sets, read_words, shingles, slices

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
# 32 bands of 4 values: a pair of similarity 0.75 shares a band but for 5 in a million, one of 0.3 with 23 %.
PERMUTATIONS = 64
BAND_VALUES = 4
# Shingles that one comparison task holds at most, besides those of a single document.
TASK_SHINGLES = 1_000_000

_rng = np.random.Generator(np.random.PCG64(7))
_FLIPS = _rng.integers(0, 1 << 63, PERMUTATIONS, np.uint64)
_FACTORS = _rng.integers(0, 1 << 62, PERMUTATIONS, np.uint64) * np.uint64(4) + np.uint64(3)
_BAND_FACTORS = _rng.integers(0, 1 << 62, BAND_VALUES, np.uint64) * np.uint64(4) + np.uint64(3)


def signatures(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each set's values under each permutation; sets must not be empty."""
    out = np.empty((len(begins), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS):
        moved = (values ^ _FLIPS[k]) * _FACTORS[k]
        out[:, 2 * k] = np.minimum.reduceat(moved, begins)
        out[:, 2 * k + 1] = np.maximum.reduceat(moved, begins)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of signature values; the band's number is part of the key.

    A band takes values of distinct permutations: first all minima, then all maxima.
    """
    ordered = np.concatenate([signature[:, ::2], signature[:, 1::2]], axis=1)
    bands = ordered.reshape(len(signature), -1, BAND_VALUES)
    keys = (bands * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(bands.shape[1], dtype=np.uint64)


def sketch(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, content, bands`` of each text; ``content`` is equal for equal sets, and both are null without words."""

    def run(batch: pa.RecordBatch):
        for part in slices(batch, "text"):
            values, begins = distinct_sets(*shingles(read_words(part.column("text")), SHINGLE_WORDS))
            sizes = np.diff(begins)
            some = np.flatnonzero(sizes)
            bands = np.zeros((len(sizes), 2 * PERMUTATIONS // BAND_VALUES), np.uint64)
            content = [None] * len(sizes)
            if len(some):
                at = begins[some]
                bands[some] = band_keys(signatures(values, at))
                first = np.add.reduceat(values, at)
                second = np.add.reduceat(values * (values >> np.uint64(7)), at)
                for row, a, b in zip(some.tolist(), first, second, strict=True):
                    content[row] = a.tobytes() + b.tobytes() + sizes[row].tobytes()
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands.shape[1], 0))])
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[some].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(content, pa.binary()), keys],
                ["id", "n_shingles", "content", "bands"],
            )

    return map_batches(docs, run, "id long, n_shingles long, content binary, bands array<long>")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that chain all documents sharing a band.

    The smallest id of a band is its head. A document may have another head in
    every band; it is linked to the smallest of them, and so are its other
    heads, so a large group has few more links than members.
    """
    keys = sets.select("id", F.explode("bands").alias("band"))
    heads = cut_lineage(keys.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    own = keys.join(shuffled(heads), "band").groupBy("id").agg(F.collect_set("head").alias("heads"))
    linked = own.select(F.explode(F.array_append("heads", F.col("id"))).alias("a"), F.array_min("heads").alias("b"))
    return linked.where("a <> b").distinct()


def candidate_families(sets: DataFrame) -> DataFrame:
    """Chain documents that share a band: ``id, family`` of all that share one with another document."""
    return components(candidate_links(sets)).withColumnRenamed("component", "family")


def confirmed_links(values: np.ndarray, begins: np.ndarray, probes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (probe, other) of similar sets, enough of them to connect all that are linked through a probe."""
    codes = np.unique(values, return_inverse=True)[1]
    sizes = np.diff(begins)
    marked = np.zeros(len(values) + 1, bool)
    label = np.arange(len(sizes))
    links = []
    for probe in probes:
        own = codes[begins[probe] : begins[probe + 1]]
        marked[own] = True
        both = np.add.reduceat(marked[codes], begins[:-1], dtype=np.int64)
        marked[own] = False
        near = SIMILARITY[1] * both >= SIMILARITY[0] * (sizes + sizes[probe] - both)
        for other in np.flatnonzero(near & (label != label[probe])):
            if label[other] != label[probe]:
                links.append((int(probe), int(other)))
                label[label == label[other]] = label[probe]
    return links


def compare(members: DataFrame) -> DataFrame:
    """Links ``a, b`` between similar members of a family, where at least one of the two is a probe.

    ``members`` has ``cell`` (what one task compares), ``family, id, text, probe``.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")])
        parts = [distinct_sets(*shingles(read_words(p.column("text")), SHINGLE_WORDS)) for b in table.select(["text"]).combine_chunks().to_batches() for p in slices(b, "text")]
        values = np.concatenate([v for v, _ in parts])
        begins = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
        family, ids = table.column("family").to_numpy(), table.column("id").to_numpy()
        probe = table.column("probe").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(family)) + 1, [len(family)]])
        found = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            own = values[begins[a] : begins[b]]
            found += [(ids[a + x], ids[a + y]) for x, y in confirmed_links(own, begins[a : b + 1] - begins[a], np.flatnonzero(probe[a:b]))]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return members.groupBy("cell").applyInArrow(run, "a long, b long")


def _cells(members: DataFrame, docs: DataFrame, task_shingles: int) -> DataFrame:
    """Deal each family's probes and members to cells so that every probe meets every member of its family once.

    Small families share cells. A large family's probes and members are cut
    into blocks, and each pair of blocks is a cell.
    """
    volume = F.sum("n_shingles")
    sizes = cut_lineage(
        members.groupBy("family").agg(volume.alias("all"), F.sum(F.when(F.col("probe"), F.col("n_shingles")).otherwise(0)).alias("probes"))
    )
    total = sizes.where(F.col("all") <= task_shingles).agg(F.sum("all")).first()[0] or 0
    shared = int(total // task_shingles) + 1
    half = task_shingles / 2
    # Only large families have a size here: a short list, as each fills a task.
    dealt = members.join(F.broadcast(sizes.where(F.col("all") > task_shingles)), "family", "left")
    large = F.col("all").isNotNull()
    probe_blocks = F.when(large, F.ceil(F.col("probes") / half)).otherwise(1)
    member_blocks = F.when(large, F.ceil(F.col("all") / half)).otherwise(1)
    place = F.xxhash64("id", F.lit(1))
    # As a probe a document meets all blocks of members, as a member all blocks of probes.
    as_probe = F.transform(
        F.sequence(F.lit(0).cast("long"), member_blocks - 1), lambda m: F.struct(F.pmod(place, probe_blocks).alias("p"), m.alias("m"), F.lit(True).alias("probe"))
    )
    as_member = F.transform(
        F.sequence(F.lit(0).cast("long"), probe_blocks - 1), lambda p: F.struct(p.alias("p"), F.pmod(place, member_blocks).alias("m"), F.lit(False).alias("probe"))
    )
    own = F.when(~large, F.array(F.struct(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("m"), F.col("probe").alias("probe"))))
    spread = F.when(F.col("probe"), F.concat(as_probe, as_member)).otherwise(as_member)
    cell = F.when(large, F.xxhash64("family", "at.p", "at.m")).otherwise(F.pmod(F.xxhash64("family"), F.lit(shared)))
    placed = dealt.select("family", "id", "all", F.explode(F.coalesce(own, spread)).alias("at"))
    placed = placed.groupBy("family", "id", cell.alias("cell")).agg(F.max("at.probe").alias("probe"))
    return shuffled(placed).join(docs.select("id", "text"), "id")


def similar_links(families: DataFrame, docs: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links that connect exactly the members of each family that are similar, directly or through others.

    ``families`` has ``family, id, n_shingles``. In a family that fits in one task all members are probes,
    and all pairs are compared there. In a larger one a random part that fits
    is compared with all members first; what then lies outside the family's
    largest group is compared with all members, which covers every pair that
    is not yet connected.
    """
    sizes = families.groupBy("family").agg(F.sum("n_shingles").alias("all"))
    # A short list, as each of these families fills a task.
    large = cut_lineage(sizes.where(F.col("all") > task_shingles))
    share = F.col("all") * F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    first = families.join(F.broadcast(large), "family", "left").withColumn("probe", F.col("all").isNull() | (share < task_shingles / 2))
    links = cut_lineage(compare(_cells(first.drop("all"), docs, task_shingles)))
    if not large.limit(1).count():
        return links
    groups = components(links).withColumnRenamed("component", "group_id")
    members = first.where("all is not null").join(shuffled(groups), "id", "left")
    members = cut_lineage(members.select("family", "id", "n_shingles", "probe", F.coalesce("group_id", "id").alias("group_id")))
    largest = members.groupBy("family", "group_id").count().groupBy("family").agg(F.max_by("group_id", "count").alias("largest"))
    rest = members.join(F.broadcast(cut_lineage(largest)), "family")
    rest = rest.select("family", "id", "n_shingles", (~F.col("probe") & (F.col("group_id") != F.col("largest"))).alias("probe"))
    return links.union(compare(_cells(cut_lineage(rest), docs, task_shingles)))


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of 5-word shingles overlap by 75 % or
    more; a text of fewer words is one shingle, and one without words has none
    and is linked with nothing. ``component_id`` is the smallest id reachable
    over links, and that document is kept. Ids are integers; rows without an id
    are left out, and rows that repeat an id share its component. Other columns
    are not read.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    sketches = cut_lineage(sketch(texts))
    heads = cut_lineage(sketches.where("content is not null").groupBy("content").agg(F.min("id").alias("head")))
    sets = sketches.join(shuffled(heads.withColumnRenamed("head", "id")), ["content", "id"]).dropDuplicates(["content", "id"])
    # An id that heads several sets, as its rows differ, stands for all of them.
    sets = sets.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"), F.flatten(F.collect_list("bands")).alias("bands"))
    families = shuffled(candidate_families(sets.select("id", "bands"))).join(sets.select("id", "n_shingles"), "id")
    links = similar_links(cut_lineage(families), texts, task_shingles)
    groups = components(links).withColumnRenamed("id", "head")
    known = sketches.select("id", "n_shingles", "content").join(shuffled(heads), "content", "left").join(shuffled(groups), "head", "left")
    component = F.coalesce("component", "head", "id")
    return known.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``."""
    return near_groups(read_table(spark, tables_dir, "documents"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of near-duplicates; all columns pass through.

    The row with the smallest id stays, one without an id only where no row of
    the group has one. Rows are grouped by their own texts, whatever their ids.
    """
    rows = number_rows(docs, "__row")
    dropped = near_groups(rows, "__row").where("not kept").select(F.col("doc_id").alias("__row"))
    return rows.join(shuffled(dropped), "__row", "left_anti").select(*docs.columns)
