"""Exact copies, near copies and repeated passages."""

import random

import numpy as np
import pyarrow as pa

from herdbook.llm import simhash, substring_dedup
from herdbook.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    random.Random(3).shuffle(pairs)
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)} | {201: 200, 202: 200}


def test_masks_cover_every_pair_of_bits():
    for distance in (1, 2, 3):
        masks = simhash.covering_masks(distance)
        rng = random.Random(distance)
        for _ in range(2000):
            differing = sum(1 << b for b in rng.sample(range(64), distance))
            assert any(mask & differing == 0 for mask in masks)


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(4)
    numbers = {0}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(60):
            centre ^= 1 << rng.randrange(64) if rng.random() < 0.3 else 0
            numbers.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    numbers = sorted(numbers)
    prints = spark.createDataFrame([(simhash._signed(n), i) for i, n in enumerate(numbers)], "fp long, node long")
    values = np.array(numbers, np.uint64)
    for distance in (1, 2, 3):
        label = list(range(len(numbers)))
        changed = True
        while changed:
            changed = False
            for i, value in enumerate(values):
                near = np.flatnonzero(np.bitwise_count(values ^ value) <= distance)
                least = min(label[j] for j in near)
                for j in near:
                    changed |= label[j] != least
                    label[j] = least
        found = dict(connected_components(simhash.links(prints, distance)).collect())
        assert [found.get(i, i) for i in range(len(numbers))] == label


def _without_repeats(docs, window):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = text.split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def test_repeated_passages_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 400)
    rng = random.Random(6)
    passages = [" ".join(rng.choices("abcdefghij", k=rng.randrange(3, 15))) for _ in range(12)]
    docs = [(i, " ".join(rng.choices(passages, k=rng.randrange(6)))) for i in range(200)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = substring_dedup.remove_repeats(frame, window=4).collect()
    assert {r.doc_id: r.kept for r in rows} == _without_repeats(docs, 4)
    assert all(r.n_removed == sum(b - a for a, b in r.removed) for r in rows)


def test_very_long_words_have_hashes_of_their_own():
    long = b"a" * (substring_dedup.BLOCK_BYTES + 5)
    data = np.frombuffer(b"x " + long + b" y " + long + b"b x", np.uint8)
    hashes = substring_dedup.word_hashes(data, *substring_dedup.word_bounds(data))
    assert len(set(hashes.tolist())) == 4 and hashes[0] == hashes[-1]


def test_a_common_opening_is_spread_over_buckets():
    opening = " ".join(f"w{i}" for i in range(40))
    batch = pa.record_batch({"id": range(400), "text": [f"{opening} own{i}" for i in range(400)]})
    rows = [row for out in substring_dedup._bucket_rows(iter([batch]), 20, 50) for row in out.to_pylist()]
    sizes = [len(row["packed"]) for row in rows if row["marked"]]
    assert len({row["bucket"] for row in rows if row["marked"]}) == 50 and max(sizes) < 4 * sum(sizes) / 50
