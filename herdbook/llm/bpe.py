"""Byte-level BPE encoding and decoding by forced boundaries.

A merge only ever makes a token of the vocabulary.  So a byte pair that occurs
inside no token is a certain cut: no merge crosses it.  The vocabulary's
splitting rule gives the pieces of a text, forced boundaries cut these into
fragments, the merges run on each fragment alone, and the ids are concatenated.
Words repeat often; a worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from herdbook.llm._text import sha256_hex
from herdbook.sources.parquet import read_table

VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# That rule never joins white space to what stands before it, so it can be
# applied to each word with its leading white space alone.
SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# A worker's memory of words it has encoded: entries, and the longest word that
# is kept.  Other words are encoded anew.
KEPT_WORDS = 600_000
KEPT_LENGTH = 64

TOKEN_ID = attrgetter("id")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next one from code point 256."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class ForcedBoundaryCodec:
    """Encodes and decodes with the vocabulary file at ``path``, with the same
    ids and texts as its own library gives without added special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        if not plain or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self.characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(self.characters)}
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes_of = {
            i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in self.special
        } | {i: content.encode() for content, i in self.special.items()}
        tokens = [token for i, token in self.bytes_of.items() if i not in self.special.values()]
        self.inside = {pair for token in tokens for pair in zip(token, token[1:])}
        self.model = Tokenizer.from_file(path).model
        self.split = regex.compile(SPLIT)
        contents = sorted(self.special, key=len, reverse=True)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, contents)) + ")") if contents else None
        self.kept: dict[str, bytes] = {}

    def _word_ids(self, word: str) -> bytes:
        """Packed ids of one word with the white space before it: its fragments
        between forced boundaries, encoded independently and concatenated."""
        ids: list[int] = []
        whole = word[word[0] == " " :].isalpha()
        for piece in [word] if whole else self.split.findall(word):
            data = piece.encode("utf-8", "surrogatepass")
            text = "".join([self.characters[b] for b in data])
            start = 0
            if not self.inside.issuperset(zip(data, data[1:])):
                for end, pair in enumerate(zip(data, data[1:]), 1):
                    if pair not in self.inside:
                        ids += map(TOKEN_ID, self.model.tokenize(text[start:end]))
                        start = end
            ids += map(TOKEN_ID, self.model.tokenize(text[start:]))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= KEPT_LENGTH:
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            self.kept[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text.  Special tokens' own strings become their ids."""
        ids: list[bytes] = []
        kept = self.kept
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                ids.append(struct.pack("<I", self.special[part]))
                continue
            ids += [kept.get(word) or self._word_ids(word) for word in WORDS.findall(part)]
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8
        become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def codec(path: str) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of the environment
    variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` (the token ids as an array) and ``decoded_sha256`` (of the text
    decoded from them) of every row; a null or empty text has no ids.  Each executor
    reads the vocabulary file at ``path``."""

    @F.arrow_udf("ids array<int>, decoded_sha256 string")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(path)
        ids = [own.encode(t.as_py() or "") for t in texts]
        columns = [pa.array([row.astype(np.int32) for row in ids], pa.list_(pa.int32())), pa.array([sha256_hex(own.decode(row)) for row in ids], pa.string())]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded_sha256"])

    return docs.select(id_col, encode(F.col(text_col)).alias("tokens")).select(id_col, "tokens.*")


def round_trip(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text
    decoded from them).  A null text counts as empty and has no tokens.
    Repeated rows and null ids are encoded like any other row."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = codec(path), []
        for text in texts:
            ids = own.encode(text.as_py() or "")
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), sha256_hex(own.decode(ids))))
        kinds = [pa.int64(), pa.string(), pa.string()]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.select(F.col(id_col), digests(F.col(text_col)).alias("t"))
    return found.select(id_col, "t.n_tokens", "t.ids_sha256", "t.decoded_sha256")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all ``documents``."""
    return round_trip(read_table(spark, base_dir, "documents"), vocabulary_path())
