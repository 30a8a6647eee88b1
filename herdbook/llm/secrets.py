"""Secret scan with a trigram inverted index.

Every rule is a regular expression.  From its syntax tree follows a Boolean
query over trigrams that each match must contain.  Each Arrow batch of
documents is one index segment: the postings of all query trigrams are built
in one pass over the batch's bytes, the queries intersect and unite them, and
only the documents left are searched with the expression itself.  A rule
without mandatory trigrams (a run of hexadecimal digits, say) searches every
document.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import cached_property
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm._text import pack_spans, sha256_hex, utf8_buffer
from herdbook.sources.parquet import read_table


class Rule(NamedTuple):
    """``kind`` of secret, its ``pattern``, and the characters that ``group``
    must have at least; shorter matches are dropped, not retried."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of further credentials.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

MAX_ALTERNATIVES = 64


def _literals(node) -> set[str] | None:
    """All strings a syntax node can match, if they are few and finite."""
    op, value = node
    if op is syntax.LITERAL:
        return {chr(value)}
    if op in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if op is syntax.IN and all(kind is syntax.LITERAL for kind, _ in value):
        return {chr(code) for _, code in value}
    if op is syntax.SUBPATTERN:
        return _sequence_literals(value[3])
    if op is syntax.BRANCH:
        parts = [_sequence_literals(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT) and value[1] == 1:
        part = _sequence_literals(value[2])
        return part if part is None or value[0] else part | {""}
    return None


def _sequence_literals(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _literals(node)
        if part is None or len(found) * len(part) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str, flags: int = 0) -> list[list[frozenset[bytes]]]:
    """What every match of ``pattern`` contains, in lower case: all of the
    clauses, of each clause at least one alternative, of each alternative all
    trigrams.  No clauses means that any text may match."""
    runs, run = [], {""}
    for node in parser.parse(pattern, flags):
        part = _literals(node)
        if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in part}
        else:
            runs.append(run)
            run = part if part is not None else {""}
    clauses = []
    for run in [*runs, run]:
        texts = [text.encode().lower() for text in run]
        if min(map(len, texts)) >= 3:
            options = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append([o for o in options if not any(other < o for other in options)])
    return clauses


class SecretScanner:
    """Finds the spans of ``rules`` in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.queries = [trigram_query(r.pattern, r.flags) for r in rules]

    @cached_property
    def expressions(self) -> list[re.Pattern]:
        return [re.compile(r.pattern, r.flags) for r in self.rules]

    @cached_property
    def trigrams(self) -> list[bytes]:
        return sorted({t for query in self.queries for clause in query for option in clause for t in option})

    @cached_property
    def _codes(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Bytes to small classes, their number, and class triples to
        trigram numbers (from 1; 0 for triples that no query names)."""
        used = sorted({byte for trigram in self.trigrams for byte in trigram})
        classes, n = np.zeros(256, np.int32), len(used) + 1
        for i, byte in enumerate(used, 1):
            classes[byte] = i
            classes[bytes([byte]).upper()[0]] = i
        numbers = np.zeros(n**3, np.uint16)
        for i, (a, b, c) in enumerate(self.trigrams, 1):
            numbers[(classes[a] * n + classes[b]) * n + classes[c]] = i
        return classes, n, numbers

    def postings(self, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 22) -> np.ndarray:
        """A row of document flags for each trigram."""
        classes, n, numbers = self._codes
        found = np.zeros((len(self.trigrams) + 1, len(offsets) - 1), bool)
        for start in range(0, max(0, len(data) - 2), block):
            c = classes[data[start : start + block + 2]]
            number = numbers[(c[:-2] * n + c[1:-1]) * n + c[2:]]
            at = np.flatnonzero(number)
            document = np.searchsorted(offsets, at + start, "right") - 1
            inside = at + start + 2 < offsets[document + 1]
            found[number[at[inside]], document[inside]] = True
        return found[1:]

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """For each rule, the documents of the batch that may match."""
        data, offsets = utf8_buffer(texts)
        postings = dict(zip(self.trigrams, self.postings(data, offsets)))
        every = np.ones(len(texts), bool)
        out = []
        for query in self.queries:
            left = every
            for clause in query:
                left = left & np.any([np.all([postings[t] for t in option], axis=0) for option in clause], axis=0)
            out.append(np.flatnonzero(left))
        return out

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Spans of each text by start, then in the order of the rules."""
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for k, documents in enumerate(self.candidates(texts)):
            rule, expression = self.rules[k], self.expressions[k]
            for i, text in zip(documents, texts.take(pa.array(documents)).to_pylist()):
                for m in expression.finditer(text or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[i].append((m.start(), k, m.end()))
        return [[(self.rules[k].kind, start, end) for start, k, end in sorted(own)] for own in spans]


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", extra_rules: tuple[Rule, ...] = TOKEN_RULES
) -> DataFrame:
    """One row per document: its id, a count for each base kind, ``spans`` (of
    all kinds) and ``base_sha256`` (digest of the base kinds' spans).

    Positions are code points, ends exclusive.  A null text counts as empty.
    Repeated rows and null ids are scanned like any other row; an empty table
    gives an empty result.  Other columns are ignored.
    """
    scanner = SecretScanner(BASE_RULES + tuple(extra_rules))
    base = [r.kind for r in BASE_RULES]
    counts = [f"n_{kind}" for kind in base]

    @F.arrow_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for spans in scanner.scan(texts):
            own = [s for s in spans if s[0] in base]
            row = {f"n_{kind}": sum(s[0] == kind for s in own) for kind in base}
            rows.append(row | {"base_sha256": sha256_hex(pack_spans(own)), "spans": pack_spans(spans)})
        kinds = [(c, pa.int64()) for c in counts] + [("base_sha256", pa.string()), ("spans", pa.string())]
        return pa.array(rows, pa.struct(kinds))

    found = docs.select(F.col(id_col), scan(F.col(text_col)).alias("found"))
    return found.select(id_col, *[f"found.{c}" for c in (*counts, "base_sha256", "spans")])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return find_secrets(read_table(spark, base_dir, "documents"))
