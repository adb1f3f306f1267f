"""The conversation tree against a plain prefix count over small made-up conversations."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from jobvault.llm.conversation_tree import Parentheses, conversation_tree

TURNS = "conv_id long, turn long, role string, text string, path string"


def plain_tree(conversations):
    """All nodes by counting the prefixes of every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        return [p] + [x for q in children[p] for x in below(q)]

    out = set()
    for p, m in members.items():
        tree = below(p)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in tree if q)
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))
        out.add((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), sum(not children[q] for q in tree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_matching_parentheses():
    rng = random.Random(5)
    for size in (1, 40, 3000):
        shape, open_ = [True], 1
        while open_ or len(shape) < size:
            go = open_ == 0 or (len(shape) < size and rng.random() < 0.55)
            shape.append(go)
            open_ += 1 if go else -1
        stack, want = [], {}
        for k, o in enumerate(shape):
            if o:
                stack.append(k)
            else:
                want[stack.pop()] = k
        p = Parentheses(np.array(shape))
        assert p.find_close().tolist() == [want[k] for k in sorted(want)]


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_nodes_equal_a_plain_prefix_count(spark, shard_turns):
    rng = random.Random(1)
    conversations = {c: [(rng.choice(["user", "system"]), rng.choice(["ja", "nein", ""])) for _ in range(rng.randint(0, 5))] for c in range(-3, 90)}
    conversations |= {c: [("user", "hot")] * 3 for c in range(200, 320)}  # many equal ones
    conversations[400] = [("user", "long")] * 150
    rows = [(c, t, r, x or None, "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    tree = conversation_tree(spark.createDataFrame([*rows, (None, 1, "user", "x", "")], TURNS), ids, shard_turns=shard_turns)
    found = [tuple(r) for r in tree.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)


def test_repeated_null_and_missing_turns(spark):
    rows = [(1, None, None, "a", ""), (1, 0, "u", "b", ""), (1, 0, "u", "b", ""), (2, 5, "", "a", "")]
    tree = conversation_tree(spark.createDataFrame(rows, TURNS))
    assert {tuple(r) for r in tree.collect()} == plain_tree({1: [("", "a"), ("u", "b"), ("u", "b")], 2: [("", "a")]})
    assert conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
