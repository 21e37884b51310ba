"""Digest index, filter audit and conversation repair against plain versions on small rows that
are made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from scorelab.llm.digest_index import DigestIndex, newest_first, text_digests
from scorelab.llm.filter_audit import audit_filters
from scorelab.llm.turn_repair import repair_conversations

DOCS = "doc_id long, text string, lang string"
ROWS = [
    (1, "Same TEXT", "en"), (2, "same text", "de"), (3, None, None), (4, "", "en"), (5, "ÄB", "en"), (6, "äb", "en"),
    (7, "äB", "en"), (8, "x & y", "en"), (8, "x & y", "en"), (None, "no id", "en"), (None, "no id", "en"), (9, "NO ID", "en"),
]


def test_one_row_stays_for_each_text(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, DOCS)
    index = DigestIndex(spark, f"{tmp_path}/index")
    digests = text_digests(docs)
    for delivery in newest_first(digests, 3):
        index.add(delivery)
    got = index.resolve(digests).collect()
    low = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, text, _ in ROWS:
        groups.setdefault(hashlib.sha256(low(text).encode()).digest(), []).append(i)
    assert len(got) == len(ROWS)
    for digest, ids in groups.items():
        rows = [r for r in got if r.digest == digest]
        assert {r.keep_id for r in rows} == {max((i for i in ids if i is not None), default=None)}
        assert {r.group_size for r in rows} == {len(ids)} and sum(r.kept for r in rows) == 1


def test_index_goes_on_with_later_documents(spark, tmp_path):
    first = text_digests(spark.createDataFrame(ROWS[:4], DOCS))
    DigestIndex(spark, f"{tmp_path}/index").add(first)
    index = DigestIndex(spark, f"{tmp_path}/index")
    later = text_digests(spark.createDataFrame([(20, "SAME text", "en"), (21, "new", "en")], DOCS))
    for digests in (later, later, first):  # added again, nothing changes
        index.add(digests)
    assert index.entries().count() == 3
    assert {r.doc_id: (r.keep_id, r.kept) for r in index.resolve(later).collect()} == {20: (2, False), 21: (21, True)}
    nothing = text_digests(spark.createDataFrame([], DOCS))
    for delivery in newest_first(nothing, 2):
        index.add(delivery)
    assert index.resolve(nothing).count() == 0


def test_filters_are_counted_in_every_order(spark):
    dice = random.Random(2)
    words = lambda n, of: " ".join(f"w{dice.randrange(of)}" for _ in range(n))
    texts = [words(120, 9999), words(120, 20), words(30, 99), "SHOUT " * 150, words(110, 9999) + " $", None, ""]
    rows = [(i, dice.choice(texts), dice.choice(["en", "de", None])) for i in range(80)]
    labels = [(i, dice.randrange(2), dice.randrange(2)) for i in range(0, 80, 2)]
    got = audit_filters(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()
    marks = {i: (q, t) for i, q, t in labels}
    failed, seen = {}, set()
    for i, text, _ in rows:
        text = text or ""
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
        fails = [len(w) < 100, 100 * len({*w}) < 80 * len(w), 10 * len(re.findall("[A-Z]", text)) > len(text), bool(re.search(r"[#$%&*|]", text)), text in seen]
        failed[i] = {x for x, f in zip("ABCDE", fails) if f}
        seen.add(text)
    assert len(got) == 3 * 600
    removed = {}
    for r in got:
        docs = [i for i, _, lang in rows if (lang or "") == r.part]
        before, letter = {*r.filter_order[: r.step - 1]}, r.filter_order[r.step - 1]
        left = [i for i in docs if not failed[i] & before]
        out = [i for i in left if letter in failed[i]]
        late = [i for i in docs if letter in failed[i] and failed[i] & before]
        only = [i for i in docs if failed[i] == {letter}]
        good, toxic = (sum(marks.get(i, (0, 0))[k] for i in out) for k in (0, 1))
        assert list(r)[3:9] == [len(left) - len(out), len(out), len(late), len(only), good, toxic]
        removed[r.part, letter] = removed.get((r.part, letter), 0) + len(out)
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in got)
    nothing = audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert nothing.count() == 0


def cheapest(turns):
    """Cost, audit and repaired turns by trying paths in order of cost and audit."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "again" if (role, text) in seen else "cut" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    due, name = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        following = due[last]
        heapq.heappush(queue, (cost + 2, audit + "I", at, following, (*out, (name[following], ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "again"):
                more = cost + (faults[at] == "cut")
                heapq.heappush(queue, (more + 2, audit + "R", at + 1, following, (*out, (name[following], text))))
                if role[:1] == following or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (more, audit + "K", at + 1, role[:1], (*out, (role, text))))


def test_repair_is_the_cheapest_and_first_in_order(spark, monkeypatch):
    monkeypatch.setattr("scorelab.llm.turn_repair.TURNS_AT_ONCE", 7)
    dice = random.Random(4)
    # Made-up turns, many of them faulty.
    say = lambda: dice.choice(["Yes.", "No!", "Why?", "and then", "", " \n", f"Word {dice.randrange(99)}."])
    rows = []
    for c in range(120):
        for t in range(dice.randrange(1, 8)):
            rows.append((c, t * dice.choice([1, 1, 2]) + 10 * t, dice.choice(["system", "user", "user", "assistant", "assistant", "tool"]), say()))
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repair = repair_conversations(conversations)
    report = {r.conv_id: r for r in repair.report.collect()}
    turns, digests = {}, {r.conv_id: r.repaired_sha256 for r in repair.digests().collect()}
    for r in repair.turns().collect():
        turns.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert len(report) == 120
    for c, mine in itertools.groupby(rows, key=lambda r: r[0]):
        cost, audit, out = cheapest([r[1:] for r in mine])
        assert (report[c].cost, report[c].audit) == (cost, audit)
        assert sorted(turns.get(c, [])) == [(k, *turn) for k, turn in enumerate(out, 1)]
        assert digests.get(c) == (hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest() if out else None)


def test_repair_of_odd_conversations(spark):
    # Made-up turns: no numbers, nulls, a gap, a single long conversation.
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 5, "assistant", "Yes."), (None, 1, "user", "A."), (2, None, "user", "B.")]
    rows += [(3, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(3000)]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    assert got == {1: (1, 1, 0, 0, 1, 3, "DKK"), None: (0, 0, 0, 0, 0, 2, "KI"), 2: (0, 0, 0, 0, 0, 2, "KI"), 3: (0,) * 6 + ("K" * 3000,)}
    nothing = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nothing.report.count() == 0 == nothing.turns().count() == nothing.digests().count()
