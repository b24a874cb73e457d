"""The trie of conversation prefixes against plain counting, on small made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sensorlake.llm.prefix_trie import PrefixTrie, numbered_turns, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def counted(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    rows = []
    for node, at in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        rows.append((min(at), len(node), min(members[node[:-1]]) if node else None, len(at), sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def as_rows(spark, convs):
    rows = [(c, i + 1, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in convs] + [(None, 1, "user", "of no conversation", "x")]
    return spark.createDataFrame(rows, "conv_id long, position int, role string, text string, a string")


@pytest.mark.parametrize("segment, turns_per_shard", [(100_000, 1_000_000), (12, 20)])
def test_nodes_equal_plain_counts(spark, segment, turns_per_shard):
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "", "tool"]), rng.choice(["", "yes", "no", "l'été", "maybe " * 9]))
    convs = {c: [say() for _ in range(rng.randrange(7))] for c in range(0, 24000, 200)}
    convs |= {c: convs[200] + [("user", "again")] * 3 for c in range(1, 30)}
    convs |= {7777: [("user", "long")] * 40, 7778: [], 7779: []}
    found = prefix_nodes(as_rows(spark, convs), segment, turns_per_shard).select(*COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == counted(convs)


def test_no_conversations(spark):
    assert prefix_nodes(as_rows(spark, {})).count() == 0
    assert [r.conv_id for r in prefix_nodes(as_rows(spark, {5: []})).collect()] == [5]


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 3, "b", "x"), (1, None, "u", None), (1, 3, "a", "y"), (1, 3, "a", "y"), (2, 1, None, "z"), (None, 1, "u", "lost")]
    for per_block in (1000, 2):
        found = numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), per_block)
        assert sorted(map(tuple, found.collect())) == [(1, 1, "u", ""), (1, 2, "a", "y"), (1, 3, "a", "y"), (1, 4, "b", "x"), (2, 1, "", "z")]


def test_double_array_holds_every_path():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 9, 3000)
    a, b = rng.integers(0, 40, lengths.sum()), rng.integers(0, 2, lengths.sum())
    a[np.cumsum(lengths)[::3] - 1] = rng.integers(0, 9999, 1000)
    trie, states = PrefixTrie(lengths, a, b), {}
    for end, n in zip(np.cumsum(lengths), lengths):
        for d in range(n):
            path = tuple(zip(a[end - n:end - n + d + 1].tolist(), b[end - n:end - n + d + 1].tolist()))
            assert states.setdefault(path, trie.states[end - n + d]) == trie.states[end - n + d]
    assert len(set(states.values())) == len(states) == (trie.check >= 0).sum() - 1
    assert trie.end < 1.5 * len(states)
