"""Similar texts by sketches, against all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from herdbook.llm import minhash


def _set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _components(docs, percent=85):
    sets = {i: _set(text) for i, text in docs}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return label


def _families(rng, count, size):
    """Made-up texts with a few words replaced in each copy."""
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(count):
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 5, 9, 60, 200]))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) if rng.random() < 0.9 else " ".join(copy).upper() + "\n")
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_shingle_sets():
    texts = [None, "", "One", "a B", "a b c", "A b\tC a b c", "a b c a", "é É"]
    hashes, owner = minhash.shingle_sets(pa.array(texts))
    found = [set(hashes[owner == i].tolist()) for i in range(len(texts))]
    assert [len(s) for s in found] == [len(_set(t)) for t in texts]
    assert found[4] < found[5] and found[4] < found[6] and not found[3] & found[4]


def test_every_bin_fills_and_agreement_follows_similarity():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 2**63, 900).astype(np.uint64)
    own = rng.integers(0, 2**63, (2, 50)).astype(np.uint64)
    sets = [np.concatenate([shared, own[0]]), np.concatenate([shared, own[1]]), own[0][:1], own[0][:3]]
    owner = np.repeat(np.arange(4), [len(s) for s in sets])
    sketch = minhash.sketches(np.concatenate(sets), owner, 4, 1000)
    assert (sketch != minhash.EMPTY).all()
    assert abs((sketch[0] == sketch[1]).mean() - 0.9) < 0.04
    assert abs((sketch[2] == sketch[3]).mean() - 1 / 3) < 0.06


@pytest.mark.parametrize("block", [256, 7])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    monkeypatch.setattr(minhash, "BLOCK_GROWTH", 0)
    docs = _families(random.Random(block), 12, 40)
    rows = minhash.near_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.component_id for r in rows} == _components(docs)
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(_set(docs[r.doc_id][1])) for r in rows)
