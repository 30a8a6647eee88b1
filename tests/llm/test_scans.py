"""Scans of single texts: secrets, personal data, licences, test items."""

import math
import random
import re

import pyarrow as pa
import pytest

from herdbook.llm import decontamination, licences, personal_data, secrets
from herdbook.llm.licence_templates import GNU_NOTICE, TEMPLATES


def test_trigram_queries_name_what_every_match_contains():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[frozenset({b"aki", b"kia"})]]
    (clause,) = secrets.trigram_query("(token|key)=?[a-z]")
    assert set(clause) == {frozenset({b"tok", b"oke", b"ken"}), frozenset({b"key"})}


def test_rules_may_hold_letters_beyond_ascii():
    # The credential is made up for the test.
    scanner = secrets.SecretScanner([secrets.Rule("unit", "µkey=[a-zß]{8,}")])
    assert [found.tolist() for found in scanner.candidates(pa.array(["no", "µkey=abcdefghß"]))] == [[1]]


def test_secrets_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["token", "API_key", "secret", "passwd", '"', "'", " ", ":", "=", "abcdefgh", "AKIA", "Z9", "0a" * 16, "é", "\n", "ghp_" + "a" * 36]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]

    def plain(text):
        assign, access, _ = secrets.BASE_RULES
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign.pattern, text, re.A | re.I) if len(m[2]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(access.pattern, text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return [(kind, a, b) for a, _, kind, b in sorted(spans)]

    found = secrets.SecretScanner(secrets.BASE_RULES).scan(pa.array(texts))
    assert found == [plain(t) for t in texts]
    assert sum(map(len, found)) > 500


def _plain_entities(text):
    """The patterns as they stand, however long they take."""

    def luhn(digits):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_entities_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "b@", "@", ".", "1", "25", "4111 1111 1111 1111", "+1", " ", "-", "(", "0.", "é", "x.y", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert personal_data.entity_spans(text) == _plain_entities(text), text


def test_rare_words_that_give_one_address_away(spark):
    # Names and addresses are made up for the test.
    rows = [(i, f"Note {i}: ask Marwick (q7@farm.example) about the day") for i in range(5)]
    rows += [(10 + i, f"ask about the day, {i}@farm.example") for i in range(200)]
    rows += [(300 + i, "Copied once more: Tolland x9@farm.example") for i in range(3)]
    rows += [(400 + i, "ask about the long day") for i in range(400)]
    rows = {r.doc_id: r for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(w.word, w.action) for w in rows[0].words} == {("note", "remove"), ("marwick", "remove")}
    assert not rows[10].words and not rows[300].words and not rows[400].words


def test_disclosed_shares_equal_a_plain_computation(spark):
    # Names and numbers are made up for the test.
    texts = [f"call Ostrander +1 555 010 {1000 + i} soon {i}" for i in range(30)] + [f"call again soon, Ostrander {i}" for i in range(10)]
    texts += [f"nobody will call number {i}" for i in range(360)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.word, r.kind): r.share for r in personal_data.disclosing_words(docs, personal_data._found(docs, "doc_id", "text")).collect() if r.value is None}
    near, word, entity, n = 30, 40, 30, 400
    assert found["ostrander", "phone"] == pytest.approx(math.log2(near * n / (word * entity)) / math.log2(n / entity))
    assert ("call", "phone") not in found


def test_each_passage_gives_its_most_similar_licence_only():
    matcher = licences.LicenceMatcher()
    for licence, text in TEMPLATES:
        found = matcher.matches(f"Some words before. {text} Some words after.")
        assert set(found) == {licence} and found[licence][0] == 1, text
    lesser = GNU_NOTICE.format(name="Lesser General Public License", version="2.1").replace("program", "library")
    assert set(matcher.matches(lesser)) == {"LGPL-2.1"}
    newer, older = (GNU_NOTICE.format(name="General Public License", version=v) for v in "32")
    found = matcher.matches(f"{newer}\n{older}\n{lesser} Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0.")
    spans = sorted(found.values(), key=lambda f: f[1])
    assert set(found) == {"GPL-3.0", "GPL-2.0", "LGPL-2.1", "CC-BY-4.0", "CC-BY-SA-4.0"}
    assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(2000):
        item, text = ("".join(rng.choices("ab c", k=k)) for k in (rng.randrange(1, 12), rng.randrange(20)))
        assert decontamination.edit_distance_within(decontamination.letter_masks(item), len(item), text) == _distance(item, text)


def test_items_with_replaced_words_are_found():
    # Made up for the test.
    item = "the barn holds forty cows and every morning each animal visits the feeder twice."
    edited = item.replace("morning", "evening").replace("animal", "heifer").replace("forty", "sixty")
    matcher = decontamination.ItemMatcher([(1, item)])
    assert matcher.matches(f"some text before {edited} and after") == {0: _distance(item, edited)}
    assert not matcher.matches("the barn holds forty pigs but on most days no animal visits the feeder at all")
