"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts are bags of words and word pairs, hashed to a fixed number of terms and weighted
by document frequency.  Shape terms are added: triples of neighbouring character kinds
(letter, capital, digit, each common mark, ...) and words that repeat the one before.
A truncated singular value decomposition of the weighted terms of labelled
texts gives the latent space.  Labels mark few kinds of bad texts, so good ones are
learnt from in a spoiled form as well: with their words shuffled, as a list of
keywords, or with their letters replaced.  The labelled vectors, whose number is bounded by
``sample``, go to every task; each document's cosine with all of them is
computed exactly, block by block, and the nearest vote with their similarity.
"""

from __future__ import annotations

import random
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm._text import utf8_buffer
from herdbook.llm.substring_dedup import word_bounds, word_hashes
from herdbook.sources.parquet import read_table

SAMPLE = 3000
DIMENSIONS = 48
NEIGHBOURS = 25

# Neighbours vote with this power of their cosine.
VOTE_POWER = 24
ACCEPTED = 0.7
BLOCK = 256

# Bytes of one kind; all others but letters, digits and bytes of further
# alphabets share one more.
MARKS = (" ", "\n\r\t\v\f", ".", ",", "!?", "*", "#", "$%&", "|", "<>{}[]()/\\", "'\"`", ":;-_=+")
KINDS = len(MARKS) + 5

# Terms for shapes, and for hashed words and as many for pairs of them.
SHAPES = KINDS**3 + 2
WORDS = 1 << 10
TERMS = SHAPES + 2 * WORDS

# Weight of the word terms beside that of the shapes.
WORD_WEIGHT = np.float32(0.6)

# One in two good texts of so many words is learnt from in spoiled form too.  In
# shorter ones the order of words shows little, and more of them would outvote good
# neighbours.
SPOILED_WORDS = 80
SPOILED_ONE_IN = 2


def _kinds() -> np.ndarray:
    kinds = np.full(256, KINDS - 1, np.int64)
    kinds[128:] = KINDS - 2
    for first, last, kind in (("a", "z", KINDS - 3), ("A", "Z", KINDS - 4), ("0", "9", KINDS - 5)):
        kinds[ord(first) : ord(last) + 1] = kind
    for kind, marks in enumerate(MARKS):
        kinds[list(marks.encode())] = kind
    return kinds


BYTE_KINDS = _kinds()


LETTERS = (BYTE_KINDS == KINDS - 2) | (BYTE_KINDS == KINDS - 3) | (BYTE_KINDS == KINDS - 4)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
PAIR = np.uint64(0x9E3779B97F4A7C15)


def _letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = LETTERS[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def text_terms(texts: pa.Array) -> np.ndarray:
    """The share of each term in each text, as its square root; empty texts
    have none.  The last two shape terms split words into new and repeated ones."""
    data, offsets = utf8_buffer(texts)
    out = np.zeros((len(texts), TERMS), np.float32)
    for i in range(len(texts)):
        own = data[offsets[i] : offsets[i + 1]]
        kinds = BYTE_KINDS[own]
        if len(kinds) > 2:
            counts = np.bincount((kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:], minlength=SHAPES - 2)
            out[i, : SHAPES - 2] = counts / (len(kinds) - 2)
        words = word_hashes(own, *word_bounds(own))
        if len(words) > 1:
            repeated = np.mean(words[1:] == words[:-1])
            out[i, SHAPES - 2 : SHAPES] = 1 - repeated, repeated
        words = word_hashes(LOWER[own], *_letter_runs(own))
        if len(words):
            out[i, SHAPES : SHAPES + WORDS] = np.bincount((words >> np.uint64(40)).astype(np.int64) % WORDS, minlength=WORDS) / len(words)
            pairs = (words[:-1] * PAIR + words[1:]) * PAIR >> np.uint64(40)
            out[i, SHAPES + WORDS :] = np.bincount(pairs.astype(np.int64) % WORDS, minlength=WORDS) / len(words)
    out[:, SHAPES:] *= WORD_WEIGHT**2
    return np.sqrt(out)


def spoiled(text: str, seed: int) -> str:
    """A good text made bad in one of three ways: its words shuffled, each of them once as
    a list of keywords, or its letters replaced by others."""
    rng = random.Random(seed)
    words = text.split()
    if seed % 3 == 0:
        rng.shuffle(words)
        return " ".join(words)
    if seed % 3 == 1:
        keys = sorted({word.strip(".,;:!?").lower() for word in words} - {""})
        rng.shuffle(keys)
        return rng.choice([", ", " ", "; "]).join(keys)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return "".join(rng.choice(letters) if c.islower() else c for c in text)


class NeighbourModel(NamedTuple):
    """Term weights, the projection into latent space, and the labelled
    vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors; zero for texts without terms."""
        vectors = (terms * self.weights) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1.  Where no neighbour is similar, the labels' mean;
        without any labels 0.5."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        mean, out = self.labels.mean(), []
        for i in range(0, len(texts), BLOCK):
            cosines = self.latent(text_terms(texts[i : i + BLOCK])) @ self.vectors.T
            k = min(NEIGHBOURS, cosines.shape[1])
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.clip(np.take_along_axis(cosines, near, axis=1), 0, 1).astype(float) ** VOTE_POWER
            total = votes.sum(axis=1)
            out.append(np.where(total > 1e-9, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-9), mean))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def fit(terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourModel:
    """The model of labelled texts' terms."""
    if not len(labels):
        return NeighbourModel(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
    weights = (1 + np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0)))).astype(np.float32)
    weighted = terms * weights
    basis = np.random.default_rng(1).standard_normal((TERMS, dimensions + 12)).astype(np.float32)
    for _ in range(4):  # subspace iteration towards the leading singular vectors
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, right = np.linalg.svd(weighted @ basis, full_matrices=False)
    model = NeighbourModel(weights, np.ascontiguousarray((basis @ right.T)[:, :dimensions]), np.zeros(0), labels)
    return model._replace(vectors=model.latent(terms))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> NeighbourModel:
    """Learns ``label`` (0 or 1) from at most ``sample`` labelled rows of
    ``docs``, an even draw by the hash of their id, and from spoiled forms of
    some good ones among them."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = known.select(F.col("doc_id").alias("of"), F.col(label).alias("label")).orderBy(F.xxhash64("of"), "of", "label").limit(sample)

    @F.arrow_udf("array<binary>")
    def terms(texts: pa.Array, labels: pa.Array) -> pa.Array:
        rows = []
        for text, label in zip(texts.to_pylist(), labels.to_pylist()):
            forms = [text]
            if text and label == 1 and len(text.split()) >= SPOILED_WORDS:
                seed, turn = divmod(zlib.crc32(text.encode("utf-8", "surrogatepass")), SPOILED_ONE_IN)
                forms += [spoiled(text, seed)] if turn == 0 else []
            rows.append([_packed(row) for row in text_terms(pa.array(forms, pa.string()))])
        return pa.array(rows, pa.list_(pa.binary()))

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("of"))
    rows = texts.select("of", "label", terms("text", F.col("label").cast("int")).alias("terms")).collect()
    rows.sort(key=lambda row: (row["of"], row["label"], row["terms"]))
    found = [(form, 0.0 if i else float(row["label"])) for row in rows for i, form in enumerate(row["terms"])]
    return fit(_unpacked([form for form, _ in found]), np.array([label for _, label in found]))


def _packed(terms: np.ndarray) -> bytes:
    """The terms that a text has, and their shares."""
    at = np.flatnonzero(terms)
    return at.astype("<u2").tobytes() + terms[at].astype("<f2").tobytes()


def _unpacked(rows: list[bytes]) -> np.ndarray:
    out = np.zeros((len(rows), TERMS), np.float32)
    for terms, row in zip(out, rows):
        half = len(row) // 2
        terms[np.frombuffer(row[:half], "<u2")] = np.frombuffer(row[half:], "<f2")
    return out


def quality_score(model: NeighbourModel, text: Column) -> Column:
    """The score of a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher
    for better texts) and ``predicted`` (1 from a score of 0.7).

    Only the text counts.  Null and empty texts get the labels' mean.  Repeated
    rows get equal scores, rows without an id are scored too, and without any
    labels every score is 0.5.  Other columns are ignored.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(train(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches 0.7, unchanged."""
    return docs.where(quality_score(train(docs, labels), F.col("text")) >= ACCEPTED)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all ``documents``."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
