"""The jobs over whole tables against plain versions, on small tables made up for the test that
hold nulls, empty texts, copies and extra columns."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from scorelab.llm import jobs

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
low = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    dice = random.Random(12)
    prose = lambda n: " ".join(f"w{dice.randrange(400)}" for _ in range(n))
    items = [(1, prose(30)), (2, "Short item, four words"), (3, None), (10, prose(12)), (4, "")]
    texts = [prose(dice.randrange(5, 90)) for _ in range(60)] + [None, "", " \n", "Ünïcode ŌNE"]
    texts += [f"{prose(9)} {items[0][1][20:90].upper()} {prose(5)}", f"{items[3][1]} SHORT item four; words", items[0][1]]
    # Near copies: a word changed in a long text, and the same text in capitals.
    texts += [texts[3], texts[-1] + " end", items[0][1].upper()]
    docs = [(i, text, dice.choice(["en", None]), "s", 0, 1.5) for i, text in enumerate(texts, 5)]
    folder = str(tmp_path_factory.mktemp("tables"))
    kinds = "doc_id long, text string, lang string, source string, n_chars long, score double"
    spark.createDataFrame(docs, kinds).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {d[0]: d[1] for d in docs}, dict(items)


def test_benchmark_leaks(spark, tables):
    folder, docs, items = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))
    windows = {i: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for i, t in items.items() if (w := words(t))}
    got = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert got.keys() == docs.keys() and any(r.n_items > 1 for r in got.values())
    for doc, text in docs.items():
        mine, hit, found = words(text), set(), set()
        for item, held in windows.items():
            for window in held:
                for k in range(len(mine) - len(window) + 1):
                    if tuple(mine[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[doc])[1:6] == (len(mine), len(hit), len(found), digest, bool(hit))


def test_sharded_documents(spark, tables):
    folder, docs, _ = tables
    rows = jobs.sharded_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    slots, weights = {}, Counter()
    for r in rows:
        data = (docs[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots.setdefault(r.shard, []).append(r.slot)
        weights[r.shard] += r["size"]
    assert all(0 <= shard < 16 and sorted(s) in (list(range(len(s))), list(range(1, len(s) + 1))) for shard, s in slots.items())
    largest = max(r["size"] for r in rows)
    assert max(weights.values()) <= sum(weights.values()) / 16 + largest


def test_near_duplicates(spark, tables):
    folder, docs, _ = tables
    sets = {}
    for doc, text in docs.items():
        w = BLANK.findall(low(text))
        sets[doc] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    least = {doc: doc for doc in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[d]] == least[d] for d in docs):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicates(spark, folder).collect()}
    assert got == {d: (len(sets[d]), least[d], least[d] == d) for d in docs} and len({*least.values()}) < len(docs)


def test_exact_duplicates(spark, tables):
    folder, docs, _ = tables
    groups = {}
    for doc, text in docs.items():
        groups.setdefault(low(text), []).append(doc)
    want = {
        d: (max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for d in ids
    }
    assert {r.doc_id: tuple(r)[1:] for r in jobs.exact_duplicates(spark, folder).collect()} == want


def test_text_probability(spark, tables):
    folder, docs, _ = tables
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in docs}
    # The end of a text is a token too; None stands for it.
    tokens = {d: [*BLANK.findall(low(t)), None] for d, t in docs.items()}
    counts = Counter(t for d in docs if not held[d] for t in tokens[d])
    total = sum(counts.values())
    for r in jobs.text_probability(spark, folder).collect():
        mine = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in mine)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(mine), sum(t in counts for t in mine), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
