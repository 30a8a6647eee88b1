"""What the document queries return for whole tables, against plain Python."""

import hashlib
import re
from collections import Counter

import pytest
import xxhash

from herdbook.llm import exact_dedup, personal_data, secrets, simhash, substring_dedup
from herdbook.sources.parquet import read_table

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _joined(spans):
    return _sha(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return sorted((r.doc_id, r.text or "") for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect())


def test_secrets(spark, odd_dir, texts):
    def plain(text):
        found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return _joined((kind, start, end) for start, _, kind, end in sorted(found))

    rows = secrets.document_secrets(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.base_sha256) for r in rows) == Counter((i, plain(text)) for i, text in texts)


def test_personal_data(spark, odd_dir, texts):
    def luhn(number):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(number))) % 10 == 0

    def plain(text):
        def digits(m):
            return re.sub("[^0-9]", "", m[0])

        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        return _joined(found)

    rows = personal_data.document_personal_data(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.base_sha256) for r in rows) == Counter((i, plain(text)) for i, text in texts)


def test_repeated_passages(spark, odd_dir, texts):
    seen, expected = set(), {}
    for doc_id, text in texts:
        words, gone = text.encode().split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    rows = substring_dedup.document_repeats(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


def test_exact_copies(spark, odd_dir, texts):
    keep, size = {text: i for i, text in texts}, Counter(text for _, text in texts)
    rows = exact_dedup.document_copies(spark, odd_dir).collect()
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows)
    assert found == Counter((i, keep[text], size[text], keep[text] == i, _sha(text)) for i, text in texts)


def test_near_copies(spark, odd_dir, texts):
    def plain(text):
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {text: plain(text) for _, text in texts}
    first = {}
    for i, text in texts:
        first.setdefault(prints[text], i)
    changed = True
    while changed:
        changed = False
        for a in first:
            least = min(first[b] for b in first if (a ^ b).bit_count() <= 2)
            changed |= least < first[a]
            first[a] = least
    rows = simhash.document_near_copies(spark, odd_dir).collect()
    found = Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows)
    assert found == Counter((i, f"{prints[text]:016x}", first[prints[text]]) for i, text in texts)
