"""Spelling variants, against a comparison of all words."""

import random
from collections import Counter

from herdbook.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + 1 :] == b[start + 1 :] if len(a) == len(b) else (a[start + 1 :] == b[start:] if len(a) > len(b) else a[start:] == b[start + 1 :])


def _plain(occurrences):
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= 6 and c >= 5}
    out = {}
    for word in n:
        near = [w for w in n if _near(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form = best if best and n[best] >= 5 * n[word] else None
        out[word] = (form, n[word], len(near), n[form] if form else None)
    roots = {}
    for word in n:
        roots[word] = word
        while out[roots[word]][0]:
            roots[word] = out[roots[word]][0]
    return {w: (form, roots[w], *rest) for w, (form, *rest) in out.items()}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    occurrences = []
    for letters in ("ab", "abc", "aàéz"):
        for _ in range(150):
            word = "".join(rng.choices(letters, k=rng.randrange(5, 10)))
            occurrences += [word] * rng.choice([1, 5, 6, 30, 160, 900])
    rng.shuffle(occurrences)
    frame = spark.createDataFrame([(w,) for w in [*occurrences, None, "", "a"]], "word string").repartition(4)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(frame).collect()}
    assert found == _plain(occurrences)
    assert any(form and form != root for form, root, *_ in found.values())


def test_pivots_are_the_rarest_that_do_not_overlap():
    rng = random.Random(6)
    for _ in range(500):
        grams = list(zip(rng.sample(range(50), 5), rng.sample(range(9), 5)))
        pairs = [(a, b) for a in grams for b in grams if a[1] + 2 <= b[1]]
        a, b = spelling.pivots(grams)
        assert (a, b) in pairs and a[0] + b[0] == min(x[0] + y[0] for x, y in pairs)
