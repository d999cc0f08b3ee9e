"""The trie of conversations against a dictionary of all prefixes. The turns are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from dunlin.llm import prefix_trie
from dunlin.llm.prefix_trie import TernaryTree, build_trie, median_order

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(rows, more=()):
    own = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        path = tuple(t[2:] for t in sorted(own[conv]))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = {(c[0], len(p)): (members[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p]) for p, c in members.items()}
    return nodes, {(members[p][0], len(p)): c for p, c in ends.items()}


def found(trie):
    nodes = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in trie.nodes.collect()}
    ends = defaultdict(list)
    for r in sorted(trie.ends.collect(), key=lambda r: r.part_of):
        ends[r.conv_id, r.depth] += r.ends
    return nodes, dict(ends)


def conversations(seed, n):
    """Conversations that share openings; a third of them are equal, one is long."""
    rng, rows = random.Random(seed), []
    for conv in range(n):
        length = 300 if conv == 5 else 3 if conv % 3 == 0 else rng.randrange(1, 7)
        for turn in range(length):
            same = conv % 3 == 0 or rng.random() < 0.6
            rows.append((conv, turn, ["user", "assistant"][turn % 2], f"text {turn if same else rng.randrange(9)} é", "x"))
    return rows


@pytest.mark.parametrize("merged, per_row", [(64, 1000), (2, 2)])
def test_trie_matches_brute_force(spark, monkeypatch, merged, per_row):
    monkeypatch.setattr(prefix_trie, "MERGED_RANGES", merged)
    monkeypatch.setattr(prefix_trie, "ENDS_PER_ROW", per_row)
    rows = conversations(1, 90)
    rows += [(200, None, None, None, None), (200, 1, "", None, None), (201, 1, None, "", None), (None, 1, "user", "lost", None)]
    more = spark.createDataFrame([(300,), (300,), (1,), (None,)], "conv_id long")
    assert found(build_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), more)) == brute_force(rows, more=(300,))


def test_turns_of_one_number_have_a_fixed_order(spark):
    rows = [(c, 0, "user", text, None) for c, texts in enumerate(["abab", "bbaa"]) for text in texts]
    nodes, ends = found(build_trie(spark.createDataFrame(rows, SCHEMA)))
    assert ends == {(0, 4): [0, 1]} and len(nodes) == 5


def test_no_conversations_have_no_nodes(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_sorted_rows_make_a_flat_tree():
    tree = TernaryTree()
    for i in median_order(1000):
        tree.insert([i], [1])
    assert sorted(tree.turn[1:]) == list(range(1000))

    def height(node):
        return 1 + max(height(tree.low[node]), height(tree.high[node])) if node else 0

    assert height(tree.child[0]) == 10
