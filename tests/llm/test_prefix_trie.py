"""The conversation trie against nodes found by comparing every prefix."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from dimloom.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, words int, edge boolean"


def expected_nodes(rows, others=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id in others:
        turns[conv_id] += []
    whole = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for c, seq in whole.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in own if whole[c] == node)))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def rows_of(seed: int) -> list[tuple]:
    """Invented chats: many alike, one very long twice, with missing values and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(-5, 500), 60):
        for turn in range(rng.randrange(6)):
            text = rng.choice(["a b", "a b", "a  b\tc", "", None, " é x"])
            rows.append((conv_id, turn, rng.choice(["user", None]), text, "x", None, True))
    for conv_id in (900, 901):
        rows += [(conv_id, t, "user", "a b" if t < 40 else str(t), None, 1, None) for t in range(45 - conv_id % 2)]
    return rows + rows[:1] + [(None, 1, "user", "lost", None, None, None), (902, None, None, None, None, None, None)]


@pytest.mark.parametrize("task_rows", [1_000_000, 30])
def test_every_node(spark, monkeypatch, task_rows):
    monkeypatch.setattr(prefix_trie, "TASK_ROWS", task_rows)
    rows = rows_of(task_rows)
    others = spark.createDataFrame([(7000,), (900,), (None,)], "conv_id bigint")
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), others)
    assert found.columns == prefix_trie.RESULT
    assert sorted(map(tuple, found.collect()), key=str) == expected_nodes(rows, [7000, 900])


def test_many_equal_conversations_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TASK_ROWS", 50)
    rows = [(c, t, "user", "same", None, None, None) for c in range(100) for t in range(2)] + [(200, 0, "user", "b", None, None, None)]
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == expected_nodes(rows)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(empty).count() == 0
    alone = prefix_trie.conversation_trie(empty, spark.createDataFrame([(3,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 1, 0, 1, 0)]
