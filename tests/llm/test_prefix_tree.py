"""The tree of conversation beginnings, compared with one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from claimlake.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    figures = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        below = [figures[c] for c in children[path]]
        figures[path] = (
            sum(b[0] for b in below) or 1,
            sum(b[1] for b in below) + (len(members[path]) - 1) * words,
        )
    out = []
    for path, ids in members.items():
        ends = sorted(c for c in ids if len(conversations[c]) == len(path))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        out.append((min(ids), len(path), parent, len(ids), len(children[path]), *figures[path], digest))
    return sorted(out, key=str)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_tree_built_turn_by_turn(spark, seed):
    # Invented chat turns; a small vocabulary makes conversations share beginnings.
    draw = random.Random(seed)
    conversations = {}
    for conv_id in draw.sample(range(20_000), 250):
        if conversations and draw.random() < 0.4:
            start = draw.choice(list(conversations.values()))
            turns = start[: draw.randint(0, len(start))]
        else:
            turns = []
        for _ in range(draw.choice([0, 1, 2, 5, 11])):
            turns = turns + [(draw.choice(["user", "assistant"]), draw.choice(["", "yes", "a b", "one two three"]))]
        conversations[conv_id] = turns
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _rows(prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)) == plain_tree(conversations)


def test_many_conversations_end_at_one_node(spark):
    conversations = {c: [("user", "hello there")] for c in range(9000)}
    rows = [(c, 0, "user", "hello there") for c in conversations]
    assert _rows(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain_tree(conversations)


def test_odd_rows(spark):
    """NULLs count as empty, NULL turns come first, repeated rows are further turns."""
    rows = [
        (1, None, None, None, "x"),
        (1, 0, "user", "word " * 100_000, "x"),
        (2, 3, "", "", None),
        (2, 3, "", "", None),
        (None, 0, "user", "nobody's", None),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", words string")
    want = {1: [("", ""), ("user", "word " * 100_000)], 2: [("", ""), ("", "")]}
    assert _rows(prefix_tree(df)) == plain_tree(want)
    assert prefix_tree(df.where("false")).collect() == []
