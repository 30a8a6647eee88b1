"""Information-theoretic sanitisation of personal data.

Patterns find the protected entities: mail and network addresses, card and
phone numbers.  The words around them can give away what was removed.  How much
a word tells about a kind of entity, or about a single address or number, follows
from their co-occurrence in the whole corpus: the pointwise mutual information of
"the word appears" and "the entity appears close by", as a share of the
information that the entity's own appearance carries.  Rare words count too, if
chance hardly explains that they stand there so often.  Words that disclose more than a threshold are generalised
near such entities, or removed when they disclose nearly everything.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.session import ensure_checkpoint_dir
from herdbook.sources.parquet import read_table

KINDS = ("email", "ip", "card", "phone")

# Characters on either side of an entity that count as close by, unless the caller
# gives another number.
CONTEXT_CHARS = 60

# Chance that any word of a corpus is judged though it stands near an entity by
# accident, and the disclosed share of information from which a word is
# generalised or removed.
SIGNIFICANCE = 0.05
GENERALISE, REMOVE = 0.7, 0.9

# Distinct words that a task counts before it hands its counts on.
COUNTED_WORDS = 200_000

MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]{3,}")


def _mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and MAILBOX.fullmatch(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """Protected entities by kind, then by start; ends are exclusive."""
    spans = [("email", a, b) for a, b in _mail_spans(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]
    return spans


def entity_value(kind: str, written: str) -> int:
    """A number for an address or number, however it is written."""
    plain = written.lower() if kind in ("email", "ip") else DIGITS.sub("", written)
    return int.from_bytes(hashlib.blake2b(f"{kind}:{plain}".encode(), digest_size=8).digest(), "big", signed=True)


def context_words(text: str, spans: list[tuple[str, int, int]], context: int = CONTEXT_CHARS) -> list[tuple[str, str, int, int, int]]:
    """Whole words close to an entity and outside all of them, with its kind and
    value."""
    taken = [(a, b) for _, a, b in spans]
    found = set()
    for kind, a, b in spans:
        value = entity_value(kind, text[a:b])
        for start, end in ((max(0, a - context), a), (b, min(len(text), b + context))):
            for m in WORD.finditer(text, start, end):
                whole = not (m.start() and text[m.start() - 1].isalpha()) and not text[m.end() : m.end() + 1].isalpha()
                if whole and not any(m.start() < y and x < m.end() for x, y in taken):
                    found.add((m[0].lower(), kind, value, *m.span()))
    return sorted(found, key=lambda w: (w[3], w[1], w[2]))


def _found(docs: DataFrame, id_col: str, text_col: str, context: int = CONTEXT_CHARS) -> DataFrame:
    """Entities and their context words in every document."""

    @F.arrow_udf("spans array<struct<kind:string,start:int,end:int>>, words array<struct<word:string,kind:string,value:long,start:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        spans, words = [], []
        for text in texts:
            text = text.as_py() or ""
            own = entity_spans(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in own])
            words.append([{"word": w, "kind": k, "value": v, "start": a, "end": b} for w, k, v, a, b in context_words(text, own, context)])
        place = [("start", pa.int32()), ("end", pa.int32())]
        kinds = [pa.struct([("kind", pa.string()), *place]), pa.struct([("word", pa.string()), ("kind", pa.string()), ("value", pa.int64()), *place])]
        return pa.StructArray.from_arrays([pa.array(c, pa.list_(k)) for c, k in zip((spans, words), kinds)], ["spans", "words"])

    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), find(F.col(text_col)).alias("found"))
    return found.select("id", "text_hash", "found.spans", "found.words")


def _word_documents(docs: DataFrame, text_col: str) -> DataFrame:
    """In how many documents each word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(set(WORD.findall((text.as_py() or "").lower())))
                if len(counts) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_word"))


def disclosing_words(docs: DataFrame, found: DataFrame, text_col: str = "text") -> DataFrame:
    """``word``, ``kind``, ``value`` and ``share``: how much of the information in
    "this entity is close by" the word gives away, 1 at most.  Without a value,
    any entity of the kind is meant.

    A word must stand near the entity in two different texts at least, and more
    often than chance explains, given how many pairs are compared.
    """
    totals = found.agg(
        F.count("*").alias("n_docs"), F.sum(F.size("words")).alias("n_pairs"), *[F.count_if(F.array_contains("spans.kind", k)).alias(k) for k in KINDS]
    )
    n = totals.first().asDict()
    pair = lambda value: lambda w: F.struct(w["word"].alias("word"), w["kind"].alias("kind"), value(w).alias("value"))
    pairs = F.array_union(F.transform("words", pair(lambda w: w["value"])), F.transform("words", pair(lambda w: F.lit(None).cast("long"))))
    near = found.select("text_hash", F.explode(pairs).alias("w")).groupBy("w.word", "w.kind", "w.value")
    near = near.agg(F.count("*").alias("n_near"), F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).where("a != b").drop("a", "b")
    values = found.select(F.explode(F.array_distinct("words.value")).alias("of_value")).groupBy("of_value").agg(F.count("*").alias("n_entity"))
    n_kind = F.element_at(F.create_map(*[F.lit(x) for k in KINDS for x in (k, n[k])]), F.col("kind"))
    of_kinds = near.where("value is null").withColumn("n_entity", n_kind)
    of_values = near.join(values.where("n_entity > 1"), F.col("value") == F.col("of_value")).drop("of_value")
    counted = of_kinds.unionByName(of_values).join(_word_documents(docs, text_col).withColumnRenamed("word", "of"), F.col("word") == F.col("of"))
    # Chernoff's bound for a Poisson count; the first time only names the pair.
    expected, further = F.col("n_word") * F.col("n_entity") / F.lit(n["n_docs"]), F.col("n_near") - 1
    chance = further - expected + further * F.log(expected / further)
    counted = counted.where((further > expected) & (chance <= math.log(SIGNIFICANCE / max(n["n_pairs"] or 0, 1))))
    information = F.log2(F.lit(n["n_docs"]) / F.col("n_entity"))
    mutual = F.log2(F.col("n_near") * n["n_docs"] / (F.col("n_word") * F.col("n_entity")))
    return counted.where(F.col("n_entity") < n["n_docs"]).select("word", "kind", "value", (mutual / information).alias("share"))


def _judged(docs: DataFrame, id_col: str, text_col: str, context: int) -> DataFrame:
    """``id``, ``text_hash``, ``entities`` and ``words`` of every document."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = _found(docs, id_col, text_col, context).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    judged = disclosing_words(docs, found, text_col).where(F.col("share") >= GENERALISE)
    judged = judged.select(F.col("word").alias("of"), F.col("kind").alias("of_kind"), F.col("value").alias("of_value"), "share")
    words = found.select("row", F.explode("words").alias("w")).select("row", "w.*")
    action = F.when(F.max("share") >= REMOVE, "remove").otherwise("generalise")
    same = (F.col("word") == F.col("of")) & (F.col("kind") == F.col("of_kind")) & (F.col("of_value").isNull() | (F.col("value") == F.col("of_value")))
    told = words.join(judged, same).groupBy("row", "start", "end", "word").agg(action.alias("action"))
    told = told.groupBy(F.col("row").alias("in_row")).agg(F.array_sort(F.collect_list(F.struct("start", "end", "word", "action"))).alias("told"))
    return found.join(told, F.col("row") == F.col("in_row"), "left").select(
        "id", "text_hash", F.col("spans").alias("entities"), F.coalesce("told", F.expr("array()")).alias("words")
    )


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT_CHARS) -> DataFrame:
    """One row per document: id, ``entities`` (kind, start, end) and ``words``:
    the disclosing words near them (word, start, end, and ``action``,
    ``generalise`` or ``remove``).

    Words up to ``context`` characters from an entity are judged.  Positions are code
    points.  Null texts hold nothing.  All rows count for the statistics, repeated ones
    and those without an id too.  Other columns are ignored.
    """
    return _judged(docs, id_col, text_col, context).select(F.col("id").alias(id_col), "entities", "words")


def broader_term(word: str, broader: dict[str, str], disclosing: set[str]) -> str:
    """What a word is generalised to: the next broader term, and on from there past terms
    that disclose as much; without one, what its spelling tells."""
    term, seen = word.lower(), set()
    while term in broader and term not in seen:
        seen.add(term)
        term = broader[term]
        if term not in disclosing:
            return term
    return "[name]" if word[:1].isupper() else "[word]"


def sanitised_text(text: str | None, entities: list, words: list, broader: dict[str, str] | None = None) -> str:
    """The text with entities replaced by their kind, disclosing words by a broader term
    (see :func:`broader_term`) or by nothing."""
    text, out, end = text or "", [], 0
    disclosing = {w["word"] for w in words}
    marks = [(e["start"], e["end"], f"[{e['kind']}]") for e in entities]
    for w in words:
        term = broader_term(text[w["start"] : w["end"]], broader or {}, disclosing) if w["action"] == "generalise" else ""
        marks.append((w["start"], w["end"], term))
    for start, stop, mark in sorted(marks):
        if start >= end:
            out += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def sanitised_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT_CHARS, broader: dict[str, str] | None = None
) -> DataFrame:
    """``docs`` with its texts sanitised; all rows and other columns stay.

    ``broader`` maps lower-case words to more general terms and goes to every task.  A
    null text stays null.  Only documents with personal data are rewritten; rows find
    what is known of them by their id and text.
    """

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array, entities: pa.Array, words: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), entities.to_pylist(), words.to_pylist())
        return pa.array([sanitised_text(text, own, told, broader) if own else text for text, own, told in rows], pa.string())

    known = _judged(docs, id_col, text_col, context).where(F.size("entities") > 0).dropDuplicates(["id", "text_hash"])
    known = known.select(F.struct("id", "text_hash").alias("_of"), F.struct("entities", "words").alias("_found"))
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), key.alias("_key"))
    joined = rows.join(known, F.col("_key").eqNullSafe(F.col("_of")), "left")
    new = rewrite(F.col("_row").getField(text_col), F.col("_found.entities"), F.col("_found.words"))
    return joined.select(*[new.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns])


def _count(values: Column, value: str) -> Column:
    return F.size(F.filter(values, lambda v: v == value)).cast("long")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all ``documents``: a count for each kind,
    ``base_sha256`` of the entities' spans, and ``spans`` with the disclosing
    words added as ``word``."""
    found = sanitise(read_table(spark, base_dir, "documents"))
    joined = lambda column, kind: F.array_join(F.transform(column, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")
    base = joined("entities", lambda s: s["kind"])
    told = joined("words", lambda s: F.lit("word"))
    counts = [_count(F.col("entities.kind"), k).alias(f"n_{k}") for k in KINDS]
    spans = F.concat_ws(",", F.when(base != "", base), F.when(told != "", told))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))
