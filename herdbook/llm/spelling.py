"""Grouping of spelling variants by pivotal grams.

Two words are near if one letter more, less or other makes them equal.  Such an edit
spoils at most one of two bigrams that don't overlap.  So each word picks two rare
ones, its pivots, and at least one of them stands in every near word, moved by a
letter at most.  Bigrams have one order, by the number of words that hold them; of
two near words, that whose gram prefix ends first has a pivot in the prefix (the three
rarest bigrams) of the other.

However rare, a bigram is common in a large vocabulary.  The edit lies in one third of
the word, so a pivot is looked up together with the two thirds that stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdbook.session import ensure_checkpoint_dir

# A word is a run of these letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6

# Occurrences that a word needs, and how many times as frequent its form has to be.
MIN_COUNT = 5
FORM_RATIO = 5

# Bigrams in a prefix: any three hold two that don't overlap.
PREFIX = 3
PARTS = 3


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` of every run of letters in the texts that is long enough,
    with A-Z in lower case.  Null texts have none."""
    found = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), 0)).alias("run"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate("run", capitals, capitals.lower())
    return found.select("id", F.when(F.col("run").rlike("[A-Z]"), lower).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]]) -> tuple[tuple[int, int], tuple[int, int]]:
    """The two bigrams (rank, place) of least total rank that don't overlap.  Read by
    place, each is paired with the best one that ended before it."""
    best = None
    pair = None
    grams = sorted(grams, key=lambda gram: gram[1])
    ended = 0
    for gram in grams:
        while grams[ended][1] + 2 <= gram[1]:
            best = min(best or grams[ended], grams[ended])
            ended += 1
        if best and (pair is None or best[0] + gram[0] < pair[0][0] + pair[1][0]):
            pair = (best, gram)
    return pair


def thirds(size: int) -> list[tuple[int, int]]:
    cuts = [i * size // PARTS for i in range(PARTS + 1)]
    return list(zip(cuts, cuts[1:]))


def _key(rank: int, place: int, size: int, left: str, right: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{rank} {place} {size} {left} {right}") - (1 << 63)


def prefix_keys(word: str, prefix: list[tuple[int, int]]) -> set[int]:
    """Where a word is found: by each bigram of its prefix and the word without one
    of its thirds."""
    return {_key(rank, at, len(word), word[:a], word[b:]) for a, b in thirds(len(word)) for rank, at in prefix}


def pivot_keys(word: str, prefix: list[tuple[int, int]]) -> set[int]:
    """Where a word looks for near ones: they are a letter longer or shorter or of the
    same size, and differ within one of their thirds.  A pivot before it keeps its
    place, one behind it moves with the end of the word, and one that reaches into it
    may do either."""
    keys = set()
    for size in (len(word) - 1, len(word), len(word) + 1):
        shift = size - len(word)
        for a, b in thirds(size):
            for rank, at in pivots(prefix):
                places = {at} if at + 2 <= a else {at + shift} if at >= b - shift else {at, at + shift}
                keys |= {_key(rank, place, size, word[:a], word[b - shift :]) for place in places}
    return keys


def _look_ups(words: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """``key``, ``pivot`` (whether the word looks for others there, or is found),
    ``last`` (rank at which its prefix ends), ``word`` and ``n``."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value
        for batch in batches:
            keys, pivot, last, source = [], [], [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                grams = sorted((rank[word[at : at + 2]], at) for at in range(len(word) - 1))
                end = grams[PREFIX - 1][0]
                prefix = [gram for gram in grams if gram[0] <= end]
                for looks, found in ((False, prefix_keys(word, prefix)), (True, pivot_keys(word, prefix))):
                    keys += found
                    pivot += [looks] * len(found)
                last += [end] * (len(keys) - len(last))
                source += [i] * (len(keys) - len(source))
            columns = [pa.array(keys, pa.int64()), pa.array(pivot, pa.bool_()), pa.array(last, pa.int32())]
            columns += [column.take(pa.array(source, pa.int32())) for column in (batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "pivot", "last", "word", "n"])

    return words.select("word", "n").mapInArrow(rows, "key long, pivot boolean, last int, word string, n long")


def _one_edit(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 1) == 1


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``n`` (of the near word) for every two near words of a
    vocabulary (distinct ``word`` of four letters or more, ``n``), both ways round.

    The bigrams' ranks go to all workers; there are no more of them than pairs of
    letters in the alphabet.
    """
    grams = words.select(F.explode(F.expr("array_distinct(transform(sequence(1, length(word) - 1), i -> substr(word, i, 2)))")).alias("gram"))
    ordered = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    found = _look_ups(words, {row.gram: rank for rank, row in enumerate(ordered)})
    a, b = found.where("pivot").alias("a"), found.where("not pivot").alias("b")
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last")) & (F.col("a.word") != F.col("b.word"))
    pairs = a.join(b, meet & _one_edit(F.col("a.word"), F.col("b.word"))).select(
        F.explode(F.array(
            F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("n")),
            F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("n")),
        )).alias("pair")
    )
    return pairs.select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``of`` and ``root`` for every ``word`` with a ``form``.  Each round doubles the
    way that a word has gone; as every form is more frequent than its word by a fixed
    ratio, a few rounds reach the end."""
    steps = forms.select(F.col("word").alias("of"), F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("of").alias("via"), F.col("root").alias("next"))
        moved = steps.join(onward, F.col("root") == F.col("via"), "left").select(
            "of", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        steps = moved.select("of", "root")
        if moved.where("moved").isEmpty():
            return steps


def variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word that occurs often enough in ``words`` (a row with ``word`` for
    each occurrence): ``word``, its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the most frequent near word, the first by code points of equally
    frequent ones, if it is at least ``ratio`` times as frequent, else null.  The root
    is the end of the way from form to form, or the word itself.  Null and short words
    are left out; without words there are no rows.  ``min_letters`` is four at least.
    """
    if min_letters < PREFIX + 1 or ratio < 2:
        raise ValueError("words need four letters and forms twice the occurrences at least")
    ensure_checkpoint_dir(words.sparkSession)
    known = vocabulary(words, min_letters, min_count).checkpoint()
    best = near_words(known).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("word"))).alias("best")
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    rows = known.join(best, F.col("word") == F.col("of"), "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
