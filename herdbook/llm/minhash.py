"""Near-duplicate detection by fast similarity sketching.

A text's set of word shingles is thrown into the bins of a sketch, round after
round with new hashes, until every bin holds one: the smallest hash of the first
round that reached it.  In the later rounds the bins are taken in turn, so none
stays empty however small the set, and a sketch costs little more than a pass over
the set.  Two sketches agree in a share of bins that is close to the sets'
similarity.  Texts that agree in all bins of a band become one cluster of
candidates; inside a cluster the full sets are compared.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm._text import utf8_buffer
from herdbook.llm.components import connected_components
from herdbook.llm.substring_dedup import word_bounds, word_hashes
from herdbook.session import ensure_checkpoint_dir
from herdbook.sources.parquet import read_table

SHINGLE_WORDS = 3

# Least similarity (shared shingles per hundred of both sets) of linked texts.
SIMILARITY = 85

# With 40 bands of 6 bins a pair of similarity 0.85 shares no band once in 170
# million times.
BANDS, BAND_BINS = 40, 6

# Texts of a cluster that are compared in one task at least (more in clusters of n
# texts, by a multiple of the root of n), and shingles at most.
BLOCK_TEXTS = 256
BLOCK_GROWTH = 4
BLOCK_SHINGLES = 1 << 22

EMPTY = np.uint64(2**64 - 1)
BASE = np.uint64(0x9FB21C651E98DF25)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted within a text, and the
    text of each.  Letters A-Z are lower-cased; a text with fewer words than a
    shingle has one shingle of them all."""
    data, offsets = utf8_buffer(texts)
    count = len(offsets) - 1
    data = np.insert(data, offsets[1:], 32)  # texts touch in the buffer
    data[(data >= 65) & (data <= 90)] += 32
    offsets = offsets + np.arange(count + 1)
    starts, ends = word_bounds(data)
    hashed = word_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    sizes = np.bincount(owner, minlength=count)
    last = np.cumsum(sizes)
    place = np.arange(len(hashed)) - (last - sizes)[owner]
    rolled = np.zeros(len(hashed), np.uint64)
    padded = np.concatenate([hashed, np.zeros(words, np.uint64)])
    for i in range(words):
        inside = place + i < sizes[owner]
        rolled = np.where(inside, rolled * BASE + padded[i : i + len(hashed)], rolled)
    whole = place <= np.maximum(sizes[owner] - words, 0)
    rolled, owner = _mixed(rolled[whole]), owner[whole]
    order = np.lexsort((rolled, owner))
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[new], owner[new]


def sketches(hashes: np.ndarray, owner: np.ndarray, count: int, bins: int) -> np.ndarray:
    """A row of ``bins`` values for each of ``count`` sets."""
    filled = np.full(count * bins, EMPTY)
    for turn in range(2 * bins):
        if not len(hashes):
            break
        values = _mixed(hashes ^ _mixed(np.full(1, turn + 1, np.uint64)))
        at = (values >> np.uint64(33)).astype(np.int64) % bins if turn < bins else turn - bins
        at = owner * bins + at
        free = filled[at] == EMPTY
        np.minimum.at(filled, at[free], values[free])
        waiting = (filled.reshape(count, bins) == EMPTY).any(axis=1)[owner]
        hashes, owner = hashes[waiting], owner[waiting]
    return filled.reshape(count, bins)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One key per band of every sketch."""
    values = sketch.reshape(len(sketch), bands, sketch.shape[1] // bands)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), values.shape[:2])
    for i in range(values.shape[2]):
        keys = _mixed(keys * BASE + values[:, :, i])
    return keys.view(np.int64)


def _least_partner(similarity: int) -> int:
    """Shingles that a set needs to be similar to another one: both together have at
    least one more than they share."""
    union = -(-100 // (100 - similarity)) if similarity < 100 else 1
    return -(-similarity * union // 100)


def _sketched(texts: DataFrame, words: int, similarity: int, bands: int, band_bins: int) -> DataFrame:
    """``id``, ``n`` (size of the set), ``digest`` (of the set, null if empty) and
    ``keys`` (of the bands; none if the set is too small for a partner)."""
    least = _least_partner(similarity)

    @F.arrow_udf("n long, digest binary, keys array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        count = len(texts)
        hashes, owner = shingle_sets(texts, words)
        sizes = np.bincount(owner, minlength=count)
        ends = np.cumsum(sizes)
        data = hashes.tobytes()
        digests = [hashlib.blake2b(data[8 * (b - n) : 8 * b], digest_size=16).digest() if n else None for b, n in zip(ends.tolist(), sizes.tolist())]
        large = sizes >= least
        renumbered = np.cumsum(large) - 1
        inside = large[owner]
        keys = band_keys(sketches(hashes[inside], renumbered[owner[inside]], int(large.sum()), bands * band_bins), bands)
        offsets = np.concatenate([[0], np.cumsum(large * bands)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(digests, pa.binary()), lists], ["n", "digest", "keys"])

    return texts.select("id", sketch("text").alias("s")).select("id", "s.*")


def _clusters(sets: DataFrame) -> DataFrame:
    """``node`` and ``cluster`` of the sets (``node``, ``keys``) that share a band with
    another.  Every set is tied to the smallest node of each of its bands, so links
    grow with the number of sets, not of pairs."""
    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z").select(F.col("key").alias("of"), "a")
    ties = keyed.join(shared, F.col("key") == F.col("of")).where("node != a").select("a", F.col("node").alias("b")).distinct()
    parts = connected_components(ties)
    return parts.select("node", F.col("component").alias("cluster")).union(parts.select("component", "component").distinct())


def links_within(nodes: np.ndarray, sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that join the same nodes as all pairs of sets with the ``similarity``.

    The shingles of a set are put in order, rare ones first.  Two similar sets share
    one of their first shingles, for neither can miss more than a few of the other's;
    an index of these finds the candidates.  Pairs that are joined already need no
    comparison, which spares most of those in a group of near copies.
    """
    sizes = np.array([len(s) for s in sets])
    _, numbers, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    single = int((counts == 1).sum())  # these have the lowest ranks
    ranked = [np.sort(part) for part in np.split(rank[numbers], np.cumsum(sizes)[:-1])]
    index: defaultdict[int, list[int]] = defaultdict(list)
    group = np.arange(len(sets))
    own = np.zeros(len(counts), bool)
    links = []
    for x in np.argsort(sizes, kind="stable").tolist():
        first = ranked[x][: sizes[x] - -(-similarity * sizes[x] // 100) + 1]
        first = first[np.searchsorted(first, single) :].tolist()
        found = [index[token] for token in first if token in index]
        near = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        near = near[100 * sizes[near] >= similarity * sizes[x]]
        own[ranked[x]] = True
        step = 8
        while len(near := near[group[near] != group[x]]):
            part, near, step = near[:step], near[step:], 2 * step
            edges = np.cumsum(sizes[part]) - sizes[part]
            shared = np.add.reduceat(own[np.concatenate([ranked[y] for y in part.tolist()])], edges, dtype=np.int64)
            for y in part[100 * shared >= similarity * (sizes[part] + sizes[x] - shared)].tolist():
                if group[y] != group[x]:
                    links.append((int(nodes[x]), int(nodes[y])))
                    group[group == group[y]] = group[x]
        own[ranked[x]] = False
        for token in first:
            index[token].append(x)
    return links


def _blocks(n: Column, shingles: Column) -> Column:
    """Blocks into which a cluster is cut: of BLOCK_TEXTS texts, or of more in very
    large clusters, so that tasks grow as slowly as their number."""
    texts = F.greatest(F.lit(float(BLOCK_TEXTS)), BLOCK_GROWTH * F.sqrt(n))
    return F.ceil(F.greatest(n / texts, shingles / F.lit(float(BLOCK_SHINGLES))))


def _verified(texts: DataFrame, clusters: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of each cluster whose full sets are similar.
    Every two blocks of a cluster meet in one task."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        hashes, owner = shingle_sets(texts, words)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        return pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())

    def compare(rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows["shingles"]]
        links = links_within(rows["node"].to_numpy(), sets, similarity)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    sizes = clusters.groupBy("cluster").agg(_blocks(F.count("*"), F.sum("n")).alias("blocks")).withColumnRenamed("cluster", "c")
    placed = clusters.join(sizes, F.col("cluster") == F.col("c")).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    members = texts.join(placed, F.col("id") == F.col("node")).select("node", "cluster", "block", "blocks", packed("text").alias("shingles"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: (j != F.col("block")) | (F.col("blocks") == 1))
    meets = F.transform(others, lambda j: F.struct(F.least(j, "block").alias("i"), F.greatest(j, "block").alias("j")))
    spread = members.select("node", "cluster", "shingles", F.explode(meets).alias("m")).select("node", "shingles", "cluster", "m.*")
    return spread.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
    bands: int = BANDS, band_bins: int = BAND_BINS,
) -> DataFrame:
    """One row per document: id, ``n_shingles`` (distinct ones), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether that is
    its own).

    Texts are linked if they share at least ``similarity`` of every hundred shingles
    that either has.  Null texts and texts without words have no shingles and no
    links.  Rows that share an id count as linked.  Rows without an id come back
    without a component and are not kept; they join no groups.  Other columns are
    ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    own = _sketched(texts, words, similarity, bands, band_bins).checkpoint()
    sets = own.where("id is not null and digest is not null").groupBy("digest").agg(
        F.min_by(F.struct("id", "n", "keys"), "id").alias("s"), F.count("*").alias("copies")
    ).select("digest", "copies", F.col("s.id").alias("node"), "s.n", "s.keys").checkpoint()
    clusters = _clusters(sets).join(sets.select(F.col("node").alias("of"), "n"), F.col("node") == F.col("of")).select("node", "cluster", "n")
    parts = connected_components(_verified(texts, clusters, words, similarity))
    labels = sets.select("digest", "copies", "node").join(parts.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
    labels = labels.where("copies > 1 or component is not null").select(F.col("digest").alias("of"), F.coalesce("component", "node").alias("first"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    return own.join(labels, F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def document_similar_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar texts over all of ``documents``."""
    return near_copies(read_table(spark, base_dir, "documents"))
