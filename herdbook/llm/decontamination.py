"""Benchmark decontamination by pigeonhole edit matching.

A test item may appear in a document with a few words replaced.  It is split into
one piece more than edits are allowed, so at least one piece is untouched
wherever the item stands.  All pieces of all items are looked up at every place of
many texts at once, in whole arrays.  Short pieces also stand in other texts by chance.  But the edits
can be shared out among the item's parts, halved again and again, so that some
untouched piece lies in parts that all keep to their shares: a hit is followed
from the smallest part to the whole item, and dropped at the first part with too
many edits.  Myers' bit-parallel algorithm computes the distances.  Test items are a stated query set: they are taken in blocks of
bounded size, each searched in every document.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.sources.parquet import read_table

# Edits allowed per character of an item.  Two replaced words of six letters fit into
# an item of 80 characters.
ERROR_RATE = 0.15

# Characters of items in one block, of texts searched together, and of the stretch of
# them for which arrays are made.
BLOCK_CHARS = 1 << 20
TEXT_CHARS = 1 << 22
STRETCH = 1 << 19

# Characters whose classes (6 bits each) fit into one number, and how many of them pick
# the pieces to compare, by a table of so many bits.
CODE_CHARS = 10
KEY_CHARS = 6
TABLE_BITS = 20


def normalised(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def edit_budget(item: str, rate: float = ERROR_RATE) -> int:
    return int(len(item) * rate)


@lru_cache(maxsize=10_000)
def parts(size: int, budget: int) -> list[list[tuple[int, int, int]]]:
    """For each smallest part of an item the parts that it lies in, itself first
    and the whole item last: start, end and share of the edits.

    The smallest parts have a share of one edit, but the last has none if the
    budget is even.  Two halves' shares make one less than their whole's, so one
    half keeps to its share whenever the whole does.
    """
    count = budget // 2 + 1
    cuts = [size * i // count for i in range(count + 1)]
    around: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]

    def share_out(first: int, end: int) -> None:
        if end - first > 1:
            share_out(first, (first + end) // 2)
            share_out((first + end) // 2, end)
        share = 2 * (end - first) - 1 - (end == count and budget % 2 == 0)
        for own in around[first:end]:
            own.append((cuts[first], cuts[end], share))

    share_out(0, count)
    return around


class Piece(NamedTuple):
    """A piece that is untouched in some matches, and what stands beside it then.

    A part with one edit has one untouched half, the piece, and of the other half
    either the quarter ``near`` the piece stands in its place or the ``far`` one
    does, give or take a character.  Places count from the piece's last
    character.
    """

    near: str
    near_at: int
    far: str
    far_from: int
    far_to: int
    item: int
    offset: int
    part: int


def pieces(text: str, item: int, budget: int) -> Iterator[tuple[str, Piece]]:
    for part, ((a, b, share), *_) in enumerate(parts(len(text), budget)):
        if not share:
            yield text[a:b], Piece("", 0, "", 0, 0, item, b - 1, part)
            continue
        half = (a + b) // 2
        left, right = (a + half) // 2, (half + b) // 2
        yield text[a:half], Piece(text[half:right], 1, text[right:b], right - half, b - half + 2, item, half - 1, part)
        last = b - 1
        yield text[half:b], Piece(text[left:half], left - last, text[a:left], a - last - 1, left - last + 1, item, last, part)


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def edit_distance_within(masks: dict[str, int], size: int, text: str) -> int:
    """The smallest edit distance between an item of ``size`` characters and
    any part of ``text``.  Bits hold the differences between neighbouring cells
    of the distance table's current column."""
    full, last = (1 << size) - 1, 1 << (size - 1)
    rises, falls, distance, best = full, 0, size, size
    for letter in text:
        equal = masks.get(letter, 0)
        diagonal = equal | falls
        across = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(across | rises) & full, rises & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            best = min(best, distance)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(diagonal | up)) & full, up & diagonal & full
    return best


def letter_codes(letters: np.ndarray) -> np.ndarray:
    """For each place the classes of CODE_CHARS characters from there on.  Characters of
    one class are told apart later."""
    one = (letters & 63).astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(6)
    four = two[:-2] | two[2:] << np.uint64(12)
    eight = four[:-4] | four[4:] << np.uint64(24)
    return eight[:-2] | two[8:] << np.uint64(48)


def _coded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of short strings, and masks for the characters that they have."""
    sizes = np.array([min(len(text), CODE_CHARS) for text in texts])
    letters = _letters("".join(text[:CODE_CHARS].ljust(CODE_CHARS, "\0") for text in texts)).reshape(-1, CODE_CHARS)
    shifts = np.arange(CODE_CHARS, dtype=np.uint64) * np.uint64(6)
    masks = (np.uint64(1) << (sizes.astype(np.uint64) * np.uint64(6))) - np.uint64(1)
    return ((letters & 63).astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64) & masks, masks


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


class PartDistances:
    """Edit distances of many parts of items, of up to 64 characters each, at once: the
    columns of all distance tables are advanced together.  Characters of one class
    count as equal, so a distance is never too large."""

    def __init__(self, texts: list[str]):
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.masks = np.zeros((len(texts), 64), np.uint64)
        for row, text in zip(self.masks, texts):
            for i, letter in enumerate(_letters(text).tolist()):
                row[letter & 63] |= np.uint64(1 << i)

    def within(self, classes: np.ndarray, starts: np.ndarray, rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Whether part ``rows[i]`` is within ``shares[i]`` edits of the stretch that begins
        at ``starts[i]`` and is longer than the part by twice its share."""
        one, last = np.uint64(1), (self.sizes[rows] - 1).astype(np.uint64)
        ends = self.sizes[rows] + 2 * shares
        rises, falls = np.full(len(rows), ~np.uint64(0)), np.zeros(len(rows), np.uint64)
        distance = self.sizes[rows].copy()
        best = distance.copy()
        for i in range(int(ends.max(initial=0))):
            equal = self.masks[rows, classes[starts + i]]
            diagonal = equal | falls
            across = (((equal & rises) + rises) ^ rises) | equal
            up, down = falls | ~(across | rises), rises & across
            distance += ((up >> last) & one).astype(np.int64) - ((down >> last) & one).astype(np.int64)
            best = np.where(i < ends, np.minimum(best, distance), best)
            up, down = up << one, down << one
            rises, falls = down | ~(diagonal | up), up & diagonal
        return best <= shares


class PieceIndex:
    """Finds pieces, with what stands beside them, at all places of a text.  ``around`` has
    the part around each one that is compared too: its place in the item, text and
    share of the edits."""

    def __init__(self, found: list[tuple[str, Piece]], around: list[tuple[int, str, int]]):
        texts = [text for text, _ in found]
        known = [piece for _, piece in found]
        self.pieces = known
        self.sizes = np.array([len(text) for text in texts])
        self.code, self.mask = _coded(texts)
        self.near, self.near_mask = _coded([piece.near for piece in known])
        self.far, self.far_mask = _coded([piece.far for piece in known])
        self.near_at = np.array([piece.near_at for piece in known]) + self.sizes - 1
        self.far_at = np.array([piece.far_from for piece in known]) + self.sizes - 1
        self.far_places = np.array([piece.far_to - piece.far_from - len(piece.far) + 1 for piece in known])
        self.parts = PartDistances([text for _, text, _ in around])
        self.shares = np.array([share for _, _, share in around])
        self.part_at = np.array([at for at, _, _ in around]) - [piece.offset for piece in known] + self.sizes - 1 - self.shares
        ends = self.part_at + self.parts.sizes + 2 * self.shares
        self.margin = int(np.abs(np.concatenate([self.near_at, self.far_at, self.part_at, ends])).max()) + 4
        self.keys = []
        lengths = np.minimum(self.sizes, KEY_CHARS)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            mask = np.uint64((1 << 6 * int(length)) - 1)
            own = own[np.argsort(self.code[own] & mask, kind="stable")]
            keys, first, counts = np.unique(self.code[own] & mask, return_index=True, return_counts=True)
            table = np.zeros(1 << TABLE_BITS, bool)
            table[_bucket(keys)] = True
            self.keys.append((mask, table, keys, first, counts, own))

    def _in_stretch(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and pieces, for letters with a margin on either side."""
        codes = letter_codes(letters)
        classes = (letters & 63).astype(np.uint8)
        inner = codes[self.margin : len(letters) - self.margin - CODE_CHARS]
        places, pieces = [], []
        for mask, table, keys, first, counts, own in self.keys:
            key = inner & mask
            at = np.flatnonzero(table[_bucket(key)])
            rank = np.minimum(np.searchsorted(keys, key[at]), len(keys) - 1)
            same = keys[rank] == key[at]
            at, rank = at[same], rank[same]
            many = counts[rank]
            piece = own[np.repeat(first[rank] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
            at = np.repeat(at, many) + self.margin
            whole = (codes[at] & self.mask[piece]) == self.code[piece]
            at, piece = at[whole], piece[whole]
            beside = (codes[at + self.near_at[piece]] & self.near_mask[piece]) == self.near[piece]
            for i in range(3):
                stands = (codes[at + self.far_at[piece] + i] & self.far_mask[piece]) == self.far[piece]
                beside |= stands & (i < self.far_places[piece])
            at, piece = at[beside], piece[beside]
            close = self.parts.within(classes, at + self.part_at[piece], piece, self.shares[piece])
            places.append(at[close] - self.margin)
            pieces.append(piece[close])
        return np.concatenate(places), np.concatenate(pieces)

    def hits(self, letters: np.ndarray) -> Iterator[tuple[int, int]]:
        """First place and number of every piece that stands in the text, and now and
        then one that only seems to."""
        edge = np.zeros(self.margin + CODE_CHARS, np.uint32)
        padded = np.concatenate([edge[: self.margin], letters, edge])
        for start in range(0, len(letters), STRETCH):
            end = min(start + STRETCH, len(letters))
            places, pieces = self._in_stretch(padded[start : end + 2 * self.margin + CODE_CHARS])
            yield from zip((places + start).tolist(), pieces.tolist())


class ItemMatcher:
    """Finds items (id and normalised text) in normalised texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float = ERROR_RATE):
        self.items = items
        self.budgets = [edit_budget(text, rate) for _, text in items]
        self.masks = [letter_masks(text) for _, text in items]
        found = [own for i, (_, text) in enumerate(items) for own in pieces(text, i, self.budgets[i])]
        around = []
        for _, piece in found:
            text = items[piece.item][1]
            known = parts(len(text), self.budgets[piece.item])[piece.part]
            a, b, share = [part for part in known[:2] if part[1] - part[0] <= 64][-1] if known[0][1] - known[0][0] <= 64 else (0, 0, 0)
            around.append((a, text[a:b], share))
        self.index = PieceIndex(found, around)

    def _within_shares(self, text: str, start: int, i: int, part: int) -> bool:
        """Whether the parts around a piece keep to their shares of the edits, if
        item ``i`` stands at ``start``; the whole item is not compared."""
        item = self.items[i][1]
        for a, b, share in parts(len(item), self.budgets[i])[part][:-1]:
            stretch = text[max(0, start + a - share) : max(0, start + b + share)]
            if edit_distance_within(letter_masks(item[a:b]), b - a, stretch) > share:
                return False
        return True

    def matches_in(self, texts: list[str]) -> list[dict[int, int]]:
        """For each text the numbers of the items within their budgets, with their
        smallest distance."""
        starts: list[dict[int, set[int]]] = [{} for _ in texts]
        first = 0
        while first < len(texts):
            end, size = first, 0
            while end < len(texts) and (end == first or size + len(texts[end]) <= TEXT_CHARS):
                size += len(texts[end]) + 1
                end += 1
            self._find_starts(texts[first:end], starts[first:end])
            first = end
        return [self._within_budgets(text, own) for text, own in zip(texts, starts)]

    def matches(self, text: str) -> dict[int, int]:
        return self.matches_in([text])[0]

    def _find_starts(self, texts: list[str], starts: list[dict[int, set[int]]]) -> None:
        """Adds where items may start in each text."""
        edges = list(accumulate((len(text) + 1 for text in texts), initial=0))
        for place, number in self.index.hits(_letters("\n".join(texts))):
            row = bisect_right(edges, place) - 1
            piece = self.index.pieces[number]
            start = place - edges[row] + int(self.index.sizes[number]) - 1 - piece.offset
            own = starts[row].setdefault(piece.item, set())
            if start not in own and self._within_shares(texts[row], start, piece.item, piece.part):
                own.add(start)

    def _within_budgets(self, text: str, starts: dict[int, set[int]]) -> dict[int, int]:
        found = {}
        for i, at in starts.items():
            item, budget, best = self.items[i][1], self.budgets[i], len(self.items[i][1])
            checked = -1
            for start in sorted(at):
                end = start + len(item) + budget
                if end > checked and best:
                    stretch = text[max(0, start - budget) : end + budget]
                    best = min(best, 0 if item in stretch else edit_distance_within(self.masks[i], len(item), stretch))
                    checked = end + budget - 1
            if best <= budget:
                found[i] = best
        return found


_matchers: dict[tuple, ItemMatcher] = {}


def _matcher(items: tuple[tuple[int, str], ...], rate: float = ERROR_RATE) -> ItemMatcher:
    """One matcher per worker; the last block replaces the one before."""
    if (items, rate) not in _matchers:
        _matchers.clear()
        _matchers[items, rate] = ItemMatcher(list(items), rate)
    return _matchers[items, rate]


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """All items (id and normalised text), a block at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        text = normalised(text)
        if text:
            block.append((item_id, text))
            size += len(text)
        if size > BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item found in it: ``doc_id``, ``item_id``,
    ``distance`` (edits) and ``item_chars``.

    Case and white space don't count.  Up to 15 in a hundred characters of an item may
    be edited, so items under seven characters must appear unedited.  Null and empty
    items match nothing, null texts hold nothing.  Repeated rows of either table
    give repeated rows; rows without an id are searched too.  Other columns are
    ignored.
    """
    leaks = docs.sparkSession.createDataFrame([], docs.select("doc_id").schema).selectExpr(
        "doc_id", "0L as item_id", "0L as distance", "0L as item_chars"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    for block in item_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], block: tuple[tuple[int, str], ...] = block) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(block)
            for batch in batches:
                rows, items, distances, sizes = [], [], [], []
                for row, found in enumerate(matcher.matches_in([normalised(text.as_py()) for text in batch.column(1)])):
                    for i, distance in found.items():
                        rows.append(row)
                        items.append(matcher.items[i][0])
                        distances.append(distance)
                        sizes.append(len(matcher.items[i][1]))
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (items, distances, sizes))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "distance", "item_chars"])

        schema = f"doc_id {kind}, item_id long, distance long, item_chars long"
        leaks = leaks.unionAll(docs.select("doc_id", "text").mapInArrow(search, schema))
    return leaks


def _leaks(block: tuple[tuple[int, str], ...], text: Column) -> Column:
    """Whether a text column holds one of the items."""

    @F.arrow_udf("boolean")
    def leaks(texts: pa.Array) -> pa.Array:
        return pa.array([bool(found) for found in _matcher(block).matches_in([normalised(t.as_py()) for t in texts])], pa.bool_())

    return leaks(text)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, unchanged."""
    for block in item_blocks(benchmark):
        docs = docs.where(~_leaks(block, F.col("text")))
    return docs


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
