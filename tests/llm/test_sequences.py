"""Conversation repair, the conversation trie and repeated passages against plain readings of their rules.

All conversations and texts here are made up for the tests, faults included.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter

import numpy as np
import pytest

from harvest_panel.llm import repeated_passages
from harvest_panel.llm.conversation_repair import remaining_costs, repair_conversations
from harvest_panel.llm.conversation_trie import conversation_trie
from harvest_panel.llm.repeated_passages import remove_repeated_passages
from harvest_panel.llm.suffix_order import suffix_order

SOLID = re.compile(r"[^\x20\x09-\x0D]")
TURNS = "conv_id long, turn long, role string, text string, audit int"
TREES = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain_repair(turns):
    """Faults, cost, audit and repaired turns, by trying all edits in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in turns:
        solid = SOLID.findall(text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        then = "a" if last == "u" else "u"
        named = {"u": "user", "a": "assistant"}[then]
        heapq.heappush(heap, (cost + 3, audit + "I", at, then, (*out, (named, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                if role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[last] and role:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*out, (role, text))))
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, then, (*out, (named, text))))
    known = {t for t, _, _ in turns if t is not None}
    legal = sum(a[1][:1] + b[1][:1] in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        len(turns) - 1 - legal, cost, audit, list(out),
    )


def test_repairs_are_the_cheapest(spark):
    random = np.random.default_rng(3)
    rows = []
    for conversation in range(300):
        for turn in range(random.integers(1, 12)):
            role = str(random.choice(["user", "assistant", "system", "tool", ""], p=[0.4, 0.4, 0.1, 0.05, 0.05]))
            text = str(random.choice(["Yes.", "No!", "and then", " \t", "Why? ", f"Turn {turn}."]))
            rows.append((conversation, int(random.integers(0, 9)), role, text, 1))
    # One conversation of many chunks, one of nulls, one whose rows are all equal.
    rows += [(900, i, "assistant" if i % 3 else "user", f"Point {i}{'.' if i % 7 else ''}", None) for i in range(2000)]
    rows += [(901, None, None, None, 1), (901, None, "user", "Hi.", 1), (None, 1, "user", "Hi.", 1)] + [(902, 1, "user", "Hi.", 1)] * 5
    by_id = {}
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            by_id.setdefault(conversation, []).append((turn, role or "", text or ""))
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5)).collect()}
    assert got.keys() == by_id.keys()
    for conversation, turns in by_id.items():
        assert got[conversation] == plain_repair(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))), conversation
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_costs_do_not_depend_on_chunks():
    random = np.random.default_rng(1)
    for _ in range(50):
        first = np.append(0, np.cumsum(random.integers(1, 60, 4)))
        kinds = random.integers(0, 16, first[-1])
        assert (remaining_costs(kinds, first, 3) == remaining_costs(kinds, first, 1000)).all()


def plain_trie(conversations):
    members = {}
    for conversation, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conversation, len(turns)))
    children, leaves, saved = Counter(node[:-1] for node in members if node), {}, Counter()
    rows = []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = leaves.get(node, 0) or 1
        if node:
            saved[node] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            saved[node[:-1]] += saved[node]
            leaves[node[:-1]] = leaves.get(node[:-1], 0) + leaves[node]
        ends = ",".join(str(c) for c, n in sorted(own) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(own)[0], len(node), parent, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("rows_at_once", ["3", "10000"])
def test_trie_equals_a_plain_one(spark, rows_at_once):
    random = np.random.default_rng(5)
    pool = [("user", "Hello there."), ("assistant", "Hi."), ("user", ""), ("assistant", "Fine, thanks")]
    rows = [(i, [pool[k] for k in random.integers(0, 4, random.integers(0, 5))], 1) for i in range(300)]
    # A very common conversation, a long one, and one without turns.
    rows += [(1000 + i, [pool[0], pool[1]], 1) for i in range(200)] + [(2000, pool * 40, 1), (2001, [], 1)]
    odd = [(3000, None, 1), (3001, [(None, None)], 1), (None, [pool[0]], 1)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_at_once)
    try:
        got = conversation_trie(spark.createDataFrame(rows + odd, TREES).repartition(4)).collect()
        assert conversation_trie(spark.createDataFrame([], TREES)).count() == 0
    finally:
        spark.conf.set(setting, before)
    want = plain_trie([(c, t) for c, t, _ in rows] + [(3000, []), (3001, [("", "")])])
    assert sorted(map(tuple, got), key=str) == want


def test_suffixes_are_in_order():
    random = np.random.default_rng(2)
    for _ in range(500):
        symbols = np.append(random.integers(1, 4, random.integers(0, 30)), 0)
        assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def plain_removal(texts, length):
    raw = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    found = []
    for t in raw:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                covered[i : i + length] = True
        runs = int((np.diff(np.append(False, covered).astype(int)) == 1).sum())
        found.append((len(t), int(covered.sum()), runs, bytes(b for b, c in zip(t, covered, strict=True) if not c)))
    return found


@pytest.mark.parametrize("crowd", [4096, 3])
def test_repeated_passages_are_removed_exactly(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    random = np.random.default_rng(4)

    def prose(n: int) -> str:
        return "".join(random.choice(list("abcdefgh éß\n"), n))

    shared = [prose(n) for n in (150, 199, 200, 201, 260, 420)]
    texts = [prose(int(random.integers(0, 300))) + str(random.choice(shared)) + prose(int(random.integers(0, 300))) for _ in range(60)]
    base = prose(1500)
    texts += [base[:k] + "#" + base[k + 1 :] for k in range(50, 1500, 190)] + [base, base, "x" * 700, "xy" * 300, None, "", "short"]
    texts += [shared[5] * 3, prose(3000)]
    docs = spark.createDataFrame([(i % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes long").repartition(4)
    got = remove_repeated_passages(docs).collect()
    want = plain_removal(texts, 200)
    assert len(got) == len(texts) and sum(w[1] for w in want) > 10_000
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc.n_bytes], r.doc.n_bytes
    assert remove_repeated_passages(docs.limit(0)).count() == 0
