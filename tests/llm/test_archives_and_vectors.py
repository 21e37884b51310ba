"""Web archives round trip and nearest vectors against brute force, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorelab.llm.captures import archive_pages
from scorelab.llm.permutation_index import nearest_vectors


def test_archives_return_every_page_and_find_urls(spark):
    shared = "é" * 60
    rows = [
        (5, "https://a.example.org/x?q=1#top", shared), (3, "http://b.example.org/", shared), (9, None, None),
        (7, "no url\r\n at all", "short"), (8, "http://A.example.org:80/x?q=1", "short"), (None, "http://c.org/", shared),
        (-1, "http://d.org/", "below zero"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    store = archive_pages(pages)
    got = {(r.page_id, r.url): r for r in store.read_all().collect()}
    assert len(got) == len(rows)
    for page, url, html in rows:
        data, found = (html or "").encode(), got[page, url]
        assert (found.payload_bytes, found.payload_digest) == (len(data), sha256(data).hexdigest())
        revisit = page == 5
        assert (found.record_type, found.refers_to) == (("revisit", 3) if revisit else ("response", None))
    hits = store.find(["http://a.example.org/x?q=1", "http://missing.org/"]).collect()
    assert {r.page_id for r in hits} == {5, 8}
    assert archive_pages(pages.limit(0)).read_all().count() == 0


def test_nearest_vectors_reach_the_true_ones(spark, monkeypatch):
    monkeypatch.setattr("scorelab.llm.permutation_index.LEAST_SHARDS", 1)  # so that the index selects
    dice = np.random.default_rng(2)
    data = dice.normal(size=(3000, 16)).astype(np.float32)
    data[100:900] = data[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None, 1.0]), (5080, [1.0, 2.0])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    got: dict[int, dict[int, tuple[int, float]]] = {}
    for r in found:
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 20))
    exact, hits = data.astype(np.float64), 0
    for query, near in got.items():
        scores = exact @ exact[query]
        best = [int(i) for i in np.lexsort((np.arange(3000), -np.round(scores, 12))) if i != query][:20]
        assert sorted(near) == list(range(1, 21))
        hits += len({*best} & {v for v, _ in near.values()})
        assert all(abs(scores[v] - s) < 1e-12 for v, s in near.values())
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("centres", [0, 200])
def test_full_shards_find_nearly_all_neighbours(spark, monkeypatch, centres):
    monkeypatch.setattr("scorelab.llm.permutation_index.LEAST_SHARDS", 1)
    dice, size = np.random.default_rng(4), 20_000
    data = dice.normal(size=(size, 64))
    if centres:
        data = 0.5 * data + dice.normal(size=(centres, 64))[dice.integers(0, centres, size)]
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(data.ravel()), 64).cast(pa.list_(pa.float64()))
    vectors = spark.createDataFrame(pa.table({"vec_id": np.arange(size), "embedding": lists}))
    found = nearest_vectors(vectors, F.col("vec_id") % 200 == 0).select("query_id", "vec_id").collect()
    asked = np.arange(0, size, 200)
    scores = data[asked] @ data.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argpartition(-scores, 20, axis=1)[:, :20]
    true = {(int(q), int(v)) for q, near in zip(asked, best) for v in near}
    assert len(found) == len(true)
    assert len(true & {tuple(r) for r in found}) >= 0.95 * len(true)


@pytest.mark.parametrize("sigma", [0.5, 1.0])
def test_long_vectors_are_found_too(spark, monkeypatch, sigma):
    monkeypatch.setattr("scorelab.llm.permutation_index.LEAST_SHARDS", 1)
    dice, size = np.random.default_rng(6), 8000
    data = dice.normal(size=(size, 32)) * np.exp(sigma * dice.normal(size=(size, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    vectors = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, F.col("vec_id") % 100 == 0).collect()
    assert len(found) == 80 * 20
    asked = np.arange(0, size, 100)
    scores = data[asked] @ data.T
    scores[np.arange(80), asked] = -np.inf
    best = np.argpartition(-scores, 20, axis=1)[:, :20]
    true = {(int(q), int(v)) for q, near in zip(asked, best) for v in near}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(true)
