"""Removal of repeated passages by Rabin-Karp hashes of token windows.

Every window of ``window`` consecutive words has a hash.  The hashes are spread
over buckets; each bucket counts them, and every occurrence but the earliest is
marked.  Marked windows that overlap or touch merge into maximal intervals,
whose words are removed.

Hashes travel packed, one row per bucket and chunk of documents.  A hash that
repeats within a chunk is sent once, so a passage that a third of all documents
share reaches its bucket once per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm._text import utf8_buffer
from herdbook.sources.parquet import read_table

WINDOW = 20

# A chunk ends with the document that fills so many bytes of text.
CHUNK_BYTES = 5 << 20

# Buckets: so many at least, and one more for each so many bytes of text.  A task takes
# a few, so tasks grow in number with the text, not in size.
MIN_BUCKETS = 256
BUCKET_BYTES = 8 << 20
TASK_BUCKETS = 4

# Marked windows that a task gathers before it hands them on.
MARKS = 1 << 21

# Random values of bytes, and odd multipliers for places of bytes and words.
BYTE_VALUES = np.frombuffer(hashlib.shake_256(b"byte values").digest(256 * 8), np.uint64)
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
BLOCK_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK_BYTES + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


UP, DOWN = _powers(BYTE_BASE), _powers(pow(BYTE_BASE, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole number."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: running sums of byte values times powers of
    a base give every stretch of bytes by a difference and a shift."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + BLOCK_BYTES, "right"))
        if j <= i:  # one word longer than a block
            j = i + 1
            out[i:j] = np.frombuffer(hashlib.blake2b(data[at : ends[i]].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            part = data[at : ends[j - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[part] * UP[: len(part)], out=sums[1:])
            a, b = starts[i:j] - at, ends[i:j] - at
            out[i:j] = (sums[b] - sums[a]) * DOWN[a]
        i = j
    return _mixed(out)


def window_hashes(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word's place of every window that lies
    within one text."""
    data, offsets = utf8_buffer(texts)
    if len(offsets) > 2:  # texts touch in the buffer: words end there too
        gaps = offsets[1:-1]
        data = np.insert(data, gaps, 32)
        offsets = offsets + np.concatenate([[0], np.arange(1, len(offsets) - 1), [len(offsets) - 2]])
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    n = max(0, len(words) - window + 1)
    rolled = np.zeros(n, np.uint64)
    for i in range(window):
        rolled = rolled * WORD_BASE + words[i : i + n]
    first = np.searchsorted(text, np.arange(len(texts)))
    inside = text[:n] == text[window - 1 :][:n]
    owner = text[:n][inside]
    return _mixed(rolled[inside]), owner, np.flatnonzero(inside) - first[owner]


def later_occurrences(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the windows whose hash also stands at a smaller (id, place)."""
    later = np.zeros(len(hashes), bool)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    at = order[repeated]
    at = at[np.lexsort((places[at], ids[at], hashes[at]))]
    if len(at):
        new = np.concatenate([[True], hashes[at][1:] != hashes[at][:-1]])
        first = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        later[at] = (ids[at] != ids[first]) | (places[at] != places[first])
    return later


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: equal
    high bytes lie together and compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _from_planes(data: np.ndarray, kind: str) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> bytes:
    """Windows in the order of their ids; of a hash, seven bytes."""
    steps = np.diff(ids, prepend=np.int64(0))
    return _planes(steps) + _planes(places.astype("<u4")) + hashes.view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(packed, np.uint8)
    n = len(data) // 19
    hashes = np.zeros((n, 8), np.uint8)
    hashes[:, :7] = data[12 * n :].reshape(-1, 7)
    return np.cumsum(_from_planes(data[: 8 * n], "<i8")), _from_planes(data[8 * n : 12 * n], "<u4"), hashes.view("<u8").ravel()


def _pack_marks(ids: np.ndarray, places: np.ndarray, slices: int) -> list[tuple[int, bytes]]:
    """Marked windows packed by the slice of documents to which they belong."""
    part = (_mixed(ids.view(np.uint64)) % np.uint64(slices)).astype(np.int64)
    order = np.lexsort((ids, part))
    cuts = np.searchsorted(part[order], np.arange(slices + 1))
    rows = []
    for i in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[i] : cuts[i + 1]]
        rows.append((int(i), _planes(np.diff(ids[own], prepend=np.int64(0))) + _planes(places[own].astype("<u4"))))
    return rows


def _unpack_marks(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(packed, np.uint8)
    n = len(data) // 12
    return np.cumsum(_from_planes(data[: 8 * n], "<i8")), _from_planes(data[8 * n :], "<u4")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts in chunks of about CHUNK_BYTES, by id."""
    for batch in batches:
        batch = batch.filter(batch.column(0).is_valid())
        batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
        _, offsets = utf8_buffer(batch.column(1))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
            yield batch.column(0)[i:j].to_numpy().astype(np.int64), batch.column(1)[i:j]
            i = j


def _bucket_rows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per chunk, the packed windows of each bucket and, in rows that are ``marked``,
    those that repeat an earlier one of the chunk.  These need no counting any more and
    are spread by their documents, however often one passage stands."""
    for ids, texts in _chunks(batches):
        hashes, text, places = window_hashes(texts, window)
        if not len(hashes):
            continue
        windows = (ids[text], places, hashes)
        later = later_occurrences(*windows)
        bucket = (hashes >> np.uint64(40)).astype(np.int64) % buckets
        rows = [(part, True, packed) for part, packed in _pack_marks(ids[text][later], places[later], buckets)]
        left = np.flatnonzero(~later)
        left = left[np.argsort(bucket[left], kind="stable")]
        cuts = np.searchsorted(bucket[left], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            own = left[cuts[b] : cuts[b + 1]]
            rows.append((int(b), False, _pack(*(part[own] for part in windows))))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "marked", "packed"])


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Rows that come sorted by their first column, gathered by it."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, own in groupby(rows, itemgetter(0)):
        yield key, list(own)


def _marked_rows(batches: Iterator[pa.RecordBatch], slices: int) -> Iterator[pa.RecordBatch]:
    """The marked windows of rows that come bucket by bucket, packed by slice
    of documents."""
    marks: list[tuple[np.ndarray, np.ndarray]] = []

    def packed() -> pa.RecordBatch:
        rows = _pack_marks(*(np.concatenate(part) for part in zip(*marks)), slices)
        marks.clear()
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary()))], ["slice", "packed"])

    for _, rows in _by_key(batches):
        marks += [_unpack_marks(data) for _, marked, data in rows if marked]
        found = [_unpack(data) for _, marked, data in rows if not marked]
        if found:
            windows = [np.concatenate(part) for part in zip(*found)]
            later = later_occurrences(*windows)
            marks.append((windows[0][later], windows[1][later]))
        if sum(len(ids) for ids, _ in marks) > MARKS:
            yield packed()
    if marks:
        yield packed()


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``places`` of rows that come slice by slice."""
    for _, rows in _by_key(batches):
        ids, places = (np.concatenate(part) for part in zip(*(_unpack_marks(data) for _, data in rows)))
        order = np.argsort(ids, kind="stable")
        own, first = np.unique(ids[order], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array([*first, len(ids)], pa.int32()), pa.array(places[order].astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(own), lists], ["id", "places"])


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """``id`` and ``places`` (first words) of the windows of each document that
    also start earlier: in a document with a smaller id, or before in the same
    one."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = MIN_BUCKETS + size // BUCKET_BYTES
    packed = texts.mapInArrow(lambda rows: _bucket_rows(rows, window, buckets), "bucket long, marked boolean, packed binary")
    tasks = buckets // TASK_BUCKETS
    by_bucket = packed.repartition(tasks, "bucket").sortWithinPartitions("bucket")
    marks = by_bucket.mapInArrow(lambda rows: _marked_rows(rows, buckets), "slice long, packed binary")
    by_slice = marks.repartition(tasks, "slice").sortWithinPartitions("slice")
    return by_slice.mapInArrow(_document_rows, "id long, places array<int>")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``removed`` (the
    maximal removal intervals as arrays of first and end word) and ``kept``
    (the words left, joined by one space).

    A word goes if a window covers it whose words also start earlier, by id,
    then by place; windows are judged on the input.  Null texts have no words.
    Rows that share an id count as one document, each losing what is marked in
    any of them; rows without an id neither mark windows nor lose words.  Other
    columns are ignored.
    """

    @F.arrow_udf("n_words long, n_removed long, removed array<array<int>>, kept string")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, at in zip(texts, places):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            edges = np.zeros(len(words) + window + 1, np.int32)
            if at.is_valid:
                at = np.unique(at.values.to_numpy())
                at = at[at + window <= len(words)]
                edges[at] += 1
                edges[at + window] -= 1
            covered = np.cumsum(edges) > 0
            turns = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
            kept = [w for w, gone in zip(words, covered.tolist()) if not gone] if len(turns) else words
            rows.append((len(words), len(words) - len(kept), turns.tolist(), b" ".join(kept).decode("utf-8", "surrogatepass")))
        kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "removed": pa.list_(pa.list_(pa.int32())), "kept": pa.string()}
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, list(kinds))

    marks = repeated_windows(docs, id_col, text_col, window)
    texts = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    joined = texts.join(marks, F.col("own_id") == F.col("id"), "left")
    return joined.select(F.col("own_id").alias(id_col), cut("text", "places").alias("cut")).select(id_col, "cut.*")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages that stand
    earlier too."""
    left = remove_repeats(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
