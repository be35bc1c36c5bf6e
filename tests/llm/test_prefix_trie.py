"""The conversation trie against a plain one, on made-up chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from wardlens.llm.prefix_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_nodes(conversations):
    """All nodes' figures from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in children[node])
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return Counter(out)


def test_nodes_equal_a_plain_trie(spark):
    rng = random.Random(2)
    # One beginning is shared by most, one whole conversation by many, and one conversation is long.
    hot = [("user", "Hello, ünd gut'n Tag"), ("assistant", "Hi"), ("user", "")]
    conversations = {c: hot[: rng.randrange(4)] + [(rng.choice("ab"), rng.choice("xyz") * rng.randrange(3)) for _ in range(rng.randrange(5))] for c in range(400)}
    conversations |= {c: hot for c in range(5000, 14_000, 50)} | {77: hot[:1] * 600, -3: []}
    rows = [(c, k, *t) for c, turns in conversations.items() for k, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids)
    assert Counter(tuple(r) for r in got.collect()) == plain_nodes(conversations)


def test_null_turns_roles_texts_and_ids(spark):
    rows = [(1, 0, None, "b"), (1, None, "r", None), (2, 5, "", "b"), (2, 1, "r", ""), (None, 0, "r", "x")]
    got = prefix_nodes(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", depth int"))
    same = [("r", ""), ("", "b")]
    assert Counter(tuple(r) for r in got.collect()) == plain_nodes({1: same, 2: same})
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_double_array_leads_every_path_to_its_own_node():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 9, 3000)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    turns = rng.integers(0, 40, starts[-1])
    trie = DoubleArray(turns, starts)
    state_of = {(): 0}
    for i, n in enumerate(lengths):
        path = turns[starts[i] : starts[i] + n].tolist()
        for d in range(n):
            state = trie.steps[starts[i] + d]
            assert state_of.setdefault(tuple(path[: d + 1]), state) == state
            assert trie.check[state] == state_of[tuple(path[:d])] and trie.depth[state] == d + 1
    assert len(set(state_of.values())) == len(state_of) == (trie.check >= 0).sum() + 1
