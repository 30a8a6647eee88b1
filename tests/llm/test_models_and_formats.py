"""The quality classifier, the tokenizer, web archives and the pipeline."""

import gzip
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from herdbook.llm import classifier, warc
from herdbook.sources.parquet import read_table
from tests.conftest import data_root


def test_spoiled_good_texts_are_rejected(spark):
    base = os.path.join(data_root(), "sf0.1")
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    good = docs.where(classifier.held_out(F.col("doc_id"))).join(labels.where("quality = 1"), "doc_id").where("length(text) > 600")
    texts = [row.text for row in good.orderBy("doc_id").limit(120).collect()]
    model = classifier.train(docs, labels)
    rng = random.Random(8)

    def accepted(change):
        return sum(score >= classifier.ACCEPTED for score in model.scores(pa.array(map(change, texts)))) / len(texts)

    assert accepted(str) > 0.97
    assert accepted(lambda text: " ".join(rng.sample(text.split(), len(text.split())))) < 0.15
    assert accepted(lambda text: ", ".join(rng.choice(text.split()).strip(".,") for _ in text.split())) < 0.15
    assert accepted(lambda text: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=len(word))) for word in text.split())) < 0.15


def test_neighbours_equal_a_plain_search():
    rng = np.random.default_rng(5)
    terms = rng.random((60, classifier.TERMS)).astype(np.float32) ** 8
    labels = (np.arange(60) % 3 > 0).astype(float)
    model = classifier.fit(terms, labels, 8)
    texts = ["one two three", "ONE, two! 3", "x " * 50, ""]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        own = model.latent(classifier.text_terms(pa.array([text])))[0].astype(float)
        near = sorted(((float(np.dot(own, v)), label) for v, label in zip(model.vectors, labels)), reverse=True)[: classifier.NEIGHBOURS]
        votes = [(max(c, 0) ** classifier.VOTE_POWER, label) for c, label in near]
        total = sum(v for v, _ in votes)
        assert score == pytest.approx(sum(v * label for v, label in votes) / total if total > 1e-9 else labels.mean(), abs=1e-3)


def test_pages_survive_the_archive(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", ("page %d " % (i % 3)) * 30 if i % 5 else "short") for i in range(30)]
    pages += [(None, None, None), (40, None, "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (41, "http://b.example/\r\nWARC-Type: x", "é" * 90)]
    pages += [pages[3], pages[3], pages[5], (None, None, None), (None, "u", "no id " * 30), (None, "u", "no id " * 30)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    rows = warc.page_archives(spark, str(tmp_path), f"{tmp_path}/archive").collect()
    first = {}
    for i, _, html in pages:
        if i is not None and len(html) >= 90:
            first[html] = min(first.get(html, i), i)
    expected, seen = Counter(), set()
    for i, _, html in pages:
        data = (html or "").encode()
        refers = first[html] if i is not None and len(data) >= 100 and (first[html] != i or i in seen) else None
        seen.add(i)
        expected[i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers] += 1
    assert Counter(tuple(r) for r in rows) == expected
    assert [path.name for path in tmp_path.iterdir() if path.name.startswith("archive-")] == []
    captures = warc.assemble(warc.read_archives(spark, f"{tmp_path}/archive"))
    assert captures.where("size(requests) = 1 and size(metadata) = 1").count() == len(rows)
    assert warc.assemble(warc.read_archives(spark, f"{tmp_path}/archive").limit(0)).count() == 0


def test_archive_of_no_and_of_very_long_pages(spark, tmp_path):
    schema = "page_id long, url string, html string, payload string, key string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert warc.page_archives(spark, f"{tmp_path}/none", f"{tmp_path}/none/archive").count() == 0
    long = "a line\r\n\r\n" * 1_000_000
    spark.createDataFrame([(1, "u", long, "x", "y"), (2, "v", long, "x", "y")], schema).write.parquet(f"{tmp_path}/long/pages.parquet")
    rows = warc.page_archives(spark, f"{tmp_path}/long", f"{tmp_path}/long/archive").collect()
    digest = hashlib.sha256(long.encode()).hexdigest()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == [(1, len(long), digest, "response", None), (2, len(long), digest, "revisit", 1)]
    stored = warc.read_archives(spark, f"{tmp_path}/long/archive").where("record_type = 'response'").first()
    assert stored.payload == long.encode()


def test_a_cut_archive_is_reported(tmp_path):
    (tmp_path / "cut.warc").write_bytes(_record("response", "a", body=b"x" * 50)[:-20])
    with warc._open_archive(str(tmp_path / "cut.warc")) as file, pytest.raises(ValueError, match="ends within record <a>"):
        warc._read_record(file, True)


def _record(kind, record_id, *more, body=b"x"):
    lines = [f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{record_id}>\r\nContent-Length: {len(body)}", *more]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_transactions_linked_in_either_direction(spark, tmp_path):
    records = [
        _record("warcinfo", "i"),
        _record("response", "a", "WARC-Concurrent-To: <b>"),
        _record("request", "b"),
        _record("metadata", "c", "WARC-Concurrent-To: <b>"),
        _record("response", "d"),
        _record("metadata", "e", "WARC-Concurrent-To: <d>"),
        _record("metadata", "f", "WARC-Concurrent-To: <lost>"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "two.warc").write_bytes(_record("resource", "g"))
    captures = {r.record_id: r for r in warc.assemble(warc.read_archives(spark, str(tmp_path))).collect()}
    parts = {k: ([p.record_id for p in r.requests or []], [p.record_id for p in r.metadata or []]) for k, r in captures.items()}
    assert parts == {"<a>": (["<b>"], ["<c>"]), "<d>": ([], ["<e>"]), "<g>": ([], [])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_keeps_each_stage_s_survivors(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = read_table(spark, base, "documents")
    kept = corpus_pipeline.run(spark, base)
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert kept.where("size(ids) != n_tokens").count() == 0
