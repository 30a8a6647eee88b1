"""Licence scan: passages compared with licence templates by the Dice
coefficient of their word bigrams, repeated ones counted as often as they stand.

Size bounds prune the candidates.  A passage that reaches the threshold s holds
at least s / (2 - s) as many bigrams as its template and at most the inverse.  By
the same bound a match shares so many bigrams that it must hold one of a few
chosen ones; an automaton finds these, and only the stretch around them is
compared.

Licences of one family differ in a few words, so several templates match the same
passage.  The most similar one takes it; the others are compared again with what
is left around it.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect, insort
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from herdbook.llm.licence_templates import TEMPLATES
from herdbook.sources.parquet import read_table

THRESHOLD = 0.8
WORD = re.compile(r"[A-Za-z0-9]+")


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


class Template(NamedTuple):
    licence: str
    pairs: dict[tuple[str, str], int]
    size: int

    def bounds(self, threshold: float) -> tuple[int, int]:
        """Fewest and most bigrams of a passage that can match."""
        ratio = threshold / (2 - threshold)
        return math.ceil(self.size * ratio - 1e-9), int(self.size / ratio + 1e-9)

    def anchors(self, threshold: float) -> list[tuple[str, str]]:
        """Bigrams of which every match holds one: more than a match can lack;
        the longest, as they are rare elsewhere."""
        lacking, chosen = self.size - self.bounds(threshold)[0], []
        for pair in sorted(self.pairs, key=lambda b: (-len(b[0]) - len(b[1]), b)):
            if lacking < 0:
                break
            chosen.append(pair)
            lacking -= self.pairs[pair]
        return chosen


class Passage(NamedTuple):
    """Bigrams ``first`` to ``last`` of a text.  The best sorts first: the
    highest coefficient, then the longest template."""

    rank: tuple[float, int, int]
    first: int
    last: int
    anchors: list[int]


class LicenceMatcher:
    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        split = [(name, bigrams(WORD.findall(text.lower()))) for name, text in templates]
        self.templates = [Template(name, dict(Counter(pairs)), len(pairs)) for name, pairs in split]

    def __getstate__(self) -> dict:
        return {"threshold": self.threshold, "templates": self.templates}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        of: dict[str, list[int]] = {}
        for i, template in enumerate(self.templates):
            for pair in template.anchors(self.threshold):
                of.setdefault(" {} {} ".format(*pair), []).append(i)
        automaton = ahocorasick.Automaton()
        for text, own in of.items():
            automaton.add_word(text, own)
        automaton.make_automaton()
        return automaton

    def _best(self, pairs: list[tuple[str, str]], at: int, start: int, end: int, template: Template) -> tuple[float, int, int] | None:
        """The passage within pairs[start:end] that holds the bigram ``at`` and is
        most like the template, if it reaches the threshold."""
        least, most = template.bounds(self.threshold)
        start, end = max(start, at - most + 1), min(end, at + most)
        shared = [i for i in range(start, end) if pairs[i] in template.pairs]
        left = Counter(pairs[i] for i in shared)
        common = sum(min(n, template.pairs[pair]) for pair, n in left.items())
        best, found = self.threshold - 1e-9, None
        for k, first in enumerate(shared):
            # No passage from here on shares more than is left.
            if first > at or common < least or 2 * common <= best * (common + template.size):
                break
            missing, same = dict(template.pairs), 0
            for last in shared[k:]:
                if last - first >= most:
                    break
                if missing[pairs[last]]:
                    missing[pairs[last]] -= 1
                    same += 1
                    value = 2 * same / (last - first + 1 + template.size)
                    if value > best and last >= at:
                        best, found = value, (value, first, last)
            left[pairs[first]] -= 1
            common -= left[pairs[first]] < template.pairs[pairs[first]]
        return found

    def _passages(self, pairs: list[tuple[str, str]], i: int, anchors: list[int], taken: list[tuple[int, int]]) -> Iterator[Passage]:
        """Matches of a template around its anchors, outside the bigrams taken."""
        template, k = self.templates[i], 0
        while k < len(anchors):
            at = anchors[k]
            after = bisect(taken, (at, math.inf))
            start = taken[after - 1][1] if after else 0
            end = taken[after][0] if after < len(taken) else len(pairs)
            best = self._best(pairs, at, start, end, template) if start <= at < end else None
            own = bisect(anchors, best[2] if best else at, k)
            if best:
                yield Passage((-best[0], -template.size, i), best[1], best[2], anchors[k:own])
            k = own

    def matches(self, text: str) -> dict[str, tuple[float, int, int]]:
        """Per licence the best passage: coefficient, start and end.  No two
        passages overlap."""
        joined = f" {' '.join(WORD.findall(text)).lower()} "
        hits: dict[int, list[int]] = {}
        before, counted = 0, 0
        for end, own in self.automaton.iter(joined):
            counted += joined.count(" ", before, end)
            before = end
            for i in own:
                hits.setdefault(i, []).append(counted - 2)
        found: dict[str, tuple[float, int, int]] = {}
        if not hits:
            return found
        pairs, places = bigrams(joined.split()), [m.span() for m in WORD.finditer(text)]
        # Bigrams that share a word with a chosen passage, as half-open ranges.
        taken: list[tuple[int, int]] = []
        waiting = [passage for i, anchors in hits.items() for passage in self._passages(pairs, i, anchors, taken)]
        heapq.heapify(waiting)
        while waiting:
            passage = heapq.heappop(waiting)
            (value, _, i), first, last, anchors = passage
            after = bisect(taken, (last, math.inf))
            if after and taken[after - 1][1] > first:
                for rest in self._passages(pairs, i, anchors, taken):
                    heapq.heappush(waiting, rest)
                continue
            insort(taken, (first - 1, last + 2))
            found.setdefault(self.templates[i].licence, (-value, places[first][0], places[last + 1][1]))
        return found


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", matcher: LicenceMatcher | None = None) -> DataFrame:
    """One row per document and licence found in it: id, ``licence``, ``dice``
    of its best passage, and the passage's ``start`` and ``end`` in code points.

    Case, punctuation and line breaks don't count.  Null and empty texts hold no
    licence.  Repeated rows give repeated rows; rows without an id are searched
    too.  Other columns are ignored.
    """
    matcher = matcher or LicenceMatcher()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (row, licence, *found)
                for row, text in enumerate(batch.column(1))
                for licence, found in sorted(matcher.matches(text.as_py() or "").items())
            ]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            at, *columns = (pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), *columns], [id_col, "licence", "dice", "start", "end"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(search, f"`{id_col}` {kind}, licence string, dice double, start long, end long")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in ``documents``."""
    return find_licences(read_table(spark, base_dir, "documents"))
