"""Repair conversations whose turns do not alternate, at the least cost.

A repaired conversation is empty, or has an optional system turn and then user and assistant
turns in pairs. Every turn is kept (free), given the other role (2) or deleted (3, required
for blank and repeated turns), and empty turns may be inserted anywhere (2). A truncated turn
that stays costs 1 more. The letters of the edits in order, K, R, D and I, are the audit.

1. Tasks get conversations as short codes, without texts. From the last turn to the first,
   each node (turns done, role reached) learns the least cost to the end.
2. The optimal edits become nodes of their own. They are ranked by their first letter, then by
   their next 2, 4, 8 ... letters: the rank of twice the length is that of the pair (own rank,
   rank of the edit that the pointer leads to), and pointers double along. The start's edit
   with the least rank begins the least audit, which is read off through the same pointers.
3. A second pass streams the texts past their audits and gives the repaired turns.

A task holds a conversation's codes, about two kilobytes a turn while it works on them, but never
its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.llm.staging import staged, values

EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
#: Roles reached: none yet, system, user, assistant. A conversation may end at the first or last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
#: The role that an inserted or re-roled turn takes after each of these.
DUE = np.array([USER, USER, ASSISTANT, USER])
TURNS_AT_ONCE = 20_000
_NEVER = 1 << 40
_WHITE = " \t\n\x0b\f\r"
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPORTED = [f.split()[0] for f in _REPORT.split(", ")]


def _hashes() -> list[Column]:
    """128 bits that tell turns apart, and order those of one number and role."""
    return [F.xxhash64("role", "text").alias("low"), F.xxhash64(F.lit(1), "role", "text").alias("high")]


def _follows(state: np.ndarray | int, initial: np.ndarray | int) -> np.ndarray:
    """Whether a turn with this role may come next: system only first, else the role due."""
    return (initial == DUE[state]) | ((initial == SYSTEM) & (state == NONE))


def least_costs(start: np.ndarray, length: np.ndarray, role: np.ndarray, bad: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The least cost to the end from each node, ``len(role) + len(start)`` layers of four.

    Conversation c has ``length[c]`` turns from ``start[c]`` on; its layers begin at
    ``start[c] + c``. All conversations go one turn back at a time, together.
    """
    first = start + np.arange(len(start))
    cost = np.full((len(role) + len(start), 4), _NEVER)
    cost[first + length] = [0, 4, 2, 0]
    longest_first = np.argsort(-length, kind="stable")
    states = np.arange(4)
    active = len(start)
    lengths = length[longest_first]
    for back in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
        while lengths[active - 1] < back:
            active -= 1
        c = longest_first[:active]
        turn, layer = start[c] + length[c] - back, first[c] + length[c] - back
        after = cost[layer + 1]
        stay = cut[turn][:, None] + np.where(bad[turn], _NEVER, 0)[:, None]
        keep = np.where(_follows(states[None, :], role[turn][:, None]), after[np.arange(active), role[turn]][:, None], _NEVER)
        best = np.minimum(after + 3, stay + np.minimum(keep, after[:, DUE] + 2))
        once = best[:, DUE]
        cost[layer] = np.minimum(best, np.minimum(once + 2, once[:, DUE] + 4))
    return cost


def least_audits(start: np.ndarray, length: np.ndarray, role: np.ndarray, bad: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The least cost and the ASCII-least audit among the cheapest, for each conversation.

    ``role`` holds each turn's role (0 for another one), ``bad`` whether it must go and ``cut``
    whether it is truncated (0 or 1)."""
    cost = least_costs(start, length, role, bad, cut)
    conversation = np.repeat(np.arange(len(start)), length + 1)
    last = np.zeros(len(cost), bool)
    last[start + np.arange(len(start)) + length] = True
    turn = np.minimum(np.arange(len(cost)) - conversation, max(len(role) - 1, 0))
    layer, state, edit = (a.ravel() for a in np.indices((len(cost), 4, 4), dtype=np.int32))
    if not len(role):
        role, bad, cut = np.zeros(1, np.int64), np.ones(1, bool), np.zeros(1, np.int64)
    here = turn[layer]
    kept = (edit == KEEP) | (edit == REROLE)
    reached = np.where(edit == DELETE, state, np.where(edit == KEEP, role[here], DUE[state]))
    price = np.array([3, 2, 0, 2])[edit] + np.where(kept, cut[here], 0)
    allowed = ~(last[layer] & (edit != INSERT)) & ~(kept & bad[here])
    allowed &= (edit != KEEP) | _follows(state, role[here])
    target = np.minimum(layer + (edit != INSERT), len(cost) - 1)
    optimal = allowed & (cost[layer, state] == price + cost[target, reached]) & (cost[layer, state] < _NEVER)
    # An edit's first pointer leads to the least edit at its target; the end leads to itself.
    nodes = np.flatnonzero(optimal)
    end = len(nodes)
    place = np.full(len(cost) * 4, end)
    at = layer[nodes].astype(np.int64) * 4 + state[nodes]
    place[at[::-1]] = np.arange(end)[::-1]
    pointer = np.append(place[target[nodes].astype(np.int64) * 4 + reached[nodes]], end)
    letter = np.append(edit[nodes] + 1, 0)
    rank, pointers = letter.astype(np.int64), [pointer]
    while (pointer != end).any():
        rank = np.unique(rank * (end + 5) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    # Each conversation's least-ranked first edit, then the others by falling powers of two.
    origin = (start + np.arange(len(start))) * 4
    firsts = np.full(len(start), end)
    opening = np.flatnonzero(np.isin(at, origin))
    opening = opening[np.lexsort((rank[opening], at[opening]))]
    heads, where = np.unique(at[opening], return_index=True)
    firsts[np.searchsorted(origin, heads)] = opening[where]
    steps = np.zeros(len(start), np.int64)
    reach = firsts.copy()
    for k in range(len(pointers) - 1, -1, -1):
        further = pointers[k][reach] != end
        steps += further.astype(np.int64) << k
        reach = np.where(further, pointers[k][reach], reach)
    sizes = np.where(firsts == end, 0, steps + 1)
    begin = np.cumsum(sizes) - sizes
    path = np.repeat(firsts, sizes)
    step = np.arange(len(path)) - np.repeat(begin, sizes)
    for k in range(len(pointers)):
        path = np.where(step >> k & 1, pointers[k][path], path)
    text = np.frombuffer(EDITS.encode(), np.uint8)[letter[path] - 1].tobytes().decode()
    return cost[start + np.arange(len(start)), NONE], [text[b : b + n] for b, n in zip(begin, sizes)]


def _sums(flags: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[start + length] - total[start]


def _report(codes: pa.Table, start: np.ndarray) -> list[pa.Array]:
    """The report of whole conversations, which begin at ``start``."""
    length = np.diff(np.append(start, len(codes)))
    owner = np.repeat(np.arange(len(start)), length)
    column = lambda c: codes[c].combine_chunks().to_numpy(zero_copy_only=False)
    role, blank, cut = column("initial").astype(np.int64), column("blank"), column("cut")
    low, high = column("low"), column("high")
    # Equal turns side by side in their old order: all but the first are duplicates.
    order = np.lexsort((high, low, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (low[order][1:] == low[order][:-1]) & (high[order][1:] == high[order][:-1])
    again = np.zeros(len(codes), bool)
    again[order[1:][same]] = True
    again &= ~blank
    cut = cut & ~blank & ~again
    cost, audits = least_audits(start, length, role, blank | again, cut.astype(np.int64))
    next_to = owner[1:] == owner[:-1]
    legal = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    illegal = np.append(next_to & ~legal, False)
    known = column("numbered")
    turn = column("number")
    new = known & np.append(True, ~next_to | (turn[1:] != turn[:-1]) | ~known[:-1])
    distinct = _sums(new, start, length)
    # Turns without a number come first, so the lowest number follows them.
    lowest = turn[np.minimum(start + _sums(~known, start, length), len(turn) - 1)]
    gaps = np.where(distinct > 0, turn[start + length - 1] - lowest + 1 - distinct, 0)
    numbers = [gaps, *(_sums(x, start, length) for x in (blank, again, cut, illegal)), cost]
    return [pa.array(x, pa.int64()) for x in numbers] + [pa.array(audits, pa.string())]


def _openings(codes: pa.Table) -> np.ndarray:
    """Where conversations begin: the rows whose id differs from that of the row before."""
    ids = codes["conv_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    return np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on conversations, whose codes come sorted, some thousand turns at once."""

    def done(codes: pa.Table, start: np.ndarray) -> pa.RecordBatch:
        ids = codes["conv_id"].combine_chunks().take(pa.array(start))
        return pa.RecordBatch.from_arrays([ids, *_report(codes, start)], ["conv_id", *_REPORTED])

    held: list[pa.RecordBatch] = []
    waiting, enough = 0, TURNS_AT_ONCE
    for batch in batches:
        held.append(batch)
        waiting += len(batch)
        if waiting >= enough:
            codes = pa.Table.from_batches(held)
            start = _openings(codes)
            if len(start) > 1:
                yield done(codes[: start[-1]], start[:-1])
                codes = codes[start[-1] :]
            held, waiting = codes.to_batches(), len(codes)
            enough = max(TURNS_AT_ONCE, 2 * waiting)
    if waiting:
        codes = pa.Table.from_batches(held)
        yield done(codes, _openings(codes))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns. A conversation's audit comes first, then its turns in order."""
    conversation, audit, at, role, place = None, "", 0, NONE, 0
    made: list[tuple] = []

    def add(edit: str, name: str, text: str) -> None:
        nonlocal place
        place += 1
        made.append((conversation, place, edit, name, text))

    def insert() -> None:
        nonlocal at, role
        while at < len(audit) and audit[at] == "I":
            role = int(DUE[role])
            add("I", ROLES[role], "")
            at += 1

    kind = pa.int64()
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for owner, letters, name, text in zip(*(values(batch, c) for c in ("conv_id", "audit", "role", "text"))):
            if letters is not None:
                insert()
                conversation, audit, at, role, place = owner, letters, 0, NONE, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "K":
                role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[name[0]]
                add(edit, name, text)
            elif edit == "R":
                role = int(DUE[role])
                add(edit, ROLES[role], text)
        yield _turns(made, kind)
        made.clear()
    insert()
    yield _turns(made, kind)


def _turns(made: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*made)) or [()] * 5
    kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "edit", "role", "text"]
    )


@dataclass
class Repair:
    """``report`` has a row per conversation; :meth:`turns` gives the repaired turns."""

    conversations: DataFrame
    report: DataFrame

    def turns(self) -> DataFrame:
        """conv_id, place (from 1), edit, role and text of every repaired turn. Each partition
        holds whole conversations, one after another and in order."""
        audits = self.report.select(
            "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
            F.lit(None).cast("string").alias("text"), "audit",
        )
        texts = self.conversations.withColumn("audit", F.lit(None).cast("string"))
        rows = audits.unionByName(texts).repartition("conv_id")
        rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", *_hashes())
        kind = dict(rows.dtypes)["conv_id"]
        return rows.select("conv_id", "audit", "role", "text").mapInArrow(
            _apply, f"conv_id {kind}, place long, edit string, role string, text string"
        )

    def digests(self) -> DataFrame:
        """conv_id and ``repaired_sha256`` of its repaired turns, written ``role:text`` and joined
        by newlines; conversations without repaired turns have no row."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            owner, digest = None, None
            for batch in batches:
                ids, found = [], []
                for conversation, place, role, text in zip(*(values(batch, c) for c in ("conv_id", "place", "role", "text"))):
                    if place == 1:
                        if digest:
                            ids.append(owner)
                            found.append(digest.hexdigest())
                        owner, digest = conversation, hashlib.sha256()
                    else:
                        digest.update(b"\n")
                    digest.update(f"{role}:{text}".encode())
                kind = batch.schema.field("conv_id").type
                yield pa.record_batch([pa.array(ids, kind), pa.array(found, pa.string())], ["conv_id", "repaired_sha256"])
            if digest:
                yield pa.record_batch([pa.array([owner], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

        turns = self.turns()
        return turns.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string")


def repair_conversations(conversations: DataFrame) -> Repair:
    """Plan the cheapest repair of ``conversations`` (conv_id, turn, role, text).

    Turns go by number, those without one first; equal numbers by role and a hash of the text.
    Null roles and texts count as empty. The report has, per conversation: ``gaps`` in the turn
    numbers; ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` turns (no
    full stop, exclamation or question mark at the end), each by its first fault; ``illegal``
    neighbours before the repair; ``cost``; ``audit``, among the cheapest the one that comes
    first in ASCII order. An empty table gives an empty report.
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ended = F.rtrim("text", F.lit(_WHITE))
    initial = F.substring("role", 1, 1)
    codes = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(0)).alias("number"),
        F.col("turn").isNotNull().alias("numbered"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE).alias("initial"),
        (ended == "").alias("blank"),
        (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        *_hashes(),
        "turn",
        "role",
    )
    codes = codes.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "low", "high")
    kind = dict(codes.dtypes)["conv_id"]
    planned = codes.drop("turn", "role").mapInArrow(_plan, f"conv_id {kind}, {_REPORT}")
    return Repair(turns, staged(planned, "repairs"))
