"""Near-duplicate detection: SimHash fingerprints, linked through covering
locality-sensitive hashing.

Fingerprints are compared under structured bit masks.  Every bit position gets
a random vector of ``distance + 1`` bits; the mask of each non-zero vector v
keeps the positions whose vector has an odd product with v.  The vectors of up
to ``distance`` positions cannot span the whole space, so some v is orthogonal
to all of them: its mask blanks every differing bit, and the pair collides in
that table.  No pair within the distance is missed.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.components import connected_components
from herdbook.session import ensure_checkpoint_dir
from herdbook.sources.parquet import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is set if it is set
    in over half of the XXH64 hashes of the lower-cased word shingles, repeats
    included.  Fewer words than a shingle make one shingle; none give 0."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    size = min(words, len(tokens))
    starts = [0, *(ends[: len(tokens) - size] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = [hashed(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist())]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = np.array(hashes[i : i + BLOCK], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fp`` of every row."""

    @F.arrow_udf("long")
    def fp(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("id"), fp(F.col(text_col)).alias("fp"))


def covering_masks(distance: int, bits: int = BITS, seed: int = 7) -> list[int]:
    """Masks of which, for any ``distance`` bit positions, at least one blanks
    them all."""
    rng = random.Random(seed)
    vectors = [rng.randrange(1 << (distance + 1)) for _ in range(bits)]
    return [sum(((v & x).bit_count() & 1) << i for i, x in enumerate(vectors)) for v in range(1, 1 << (distance + 1))]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _colliding(prints: DataFrame, distance: int) -> DataFrame:
    """The distinct fingerprints that share a masked value with another."""
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(_signed(m)).alias("key")) for t, m in enumerate(covering_masks(distance))])
    keyed = prints.select("fp", F.explode(tables).alias("k")).select("fp", "k.*")
    crowded = keyed.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1").select(F.col("t").alias("t2"), F.col("key").alias("key2"))
    return keyed.join(crowded, (F.col("t") == F.col("t2")) & (F.col("key") == F.col("key2")), "left_semi").select("fp").distinct()


def _flips(value: Column, up_to: int) -> Column:
    """All values that differ from ``value`` in at most ``up_to`` bits."""
    single = [_signed(1 << i) for i in range(BITS)]
    flips = [0, *single] if up_to else [0]
    for _ in range(up_to - 1):
        flips = sorted({_signed((a ^ b) % (1 << BITS)) for a in flips for b in [0, *single]})
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: value.bitwiseXOR(flip))


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` (with a number
    ``node``) that join the same ones as all pairs within ``distance`` bits.

    The covering tables find the fingerprints that can have a partner.  Two of
    them are within the distance exactly if a value lies within half of it from
    both; so each names the values around it, and those that name the same one
    are linked to the smallest node there.  However many fingerprints crowd a
    bucket, rows grow with their number, not with the number of pairs.
    """
    near = prints.join(_colliding(prints, distance).withColumnRenamed("fp", "fp2"), F.col("fp") == F.col("fp2"), "left_semi")
    half = distance // 2
    around = near.select("node", F.explode(_flips(F.col("fp"), half)).alias("value"))
    if distance % 2:
        other = near.select("node", F.explode(_flips(F.col("fp"), half + 1)).alias("value"))
        meet = around.groupBy("value").agg(F.min("node").alias("a")).join(other, "value").select("a", F.col("node").alias("b"))
    else:
        least = around.groupBy("value").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
        meet = around.join(least, "value").select("a", F.col("node").alias("b"))
    return meet.where("a != b").distinct()


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``distance`` differing bits, the document's own included.

    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other.  Repeated rows get equal results.  A row without an id has a
    component only if its fingerprint is linked to a row with one; it joins no
    groups.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = fingerprints(docs, id_col, text_col, words).checkpoint()
    prints = own.where("id is not null").groupBy("fp").agg(F.min("id").alias("node"))
    parts = connected_components(links(prints, distance))
    labels = prints.join(parts.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left").select(
        F.col("fp").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return own.join(labels, F.col("fp") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``docs`` with one document of each linked group: that with
    the smallest id.  Rows without an id and rows that repeat that id stay."""
    found = near_copies(docs, id_col, text_col, words, distance).where(F.col(id_col) != F.col("component_id"))
    copies = found.select(F.col(id_col).alias("copy")).distinct()
    return docs.alias("d").join(copies.alias("c"), F.col(f"d.{id_col}") == F.col("c.copy"), "left_anti")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies over all of ``documents``."""
    return near_copies(read_table(spark, base_dir, "documents"))
