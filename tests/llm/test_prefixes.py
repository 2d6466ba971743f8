"""The trie of conversations' beginnings against plain loops.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickvault.llm import prefixes
from tickvault.llm.prefixes import end_digests, prefix_trie
from tickvault.llm.tours import list_places

TURNS = "conv_id long, turn int, role string, text string, depth string"


def trie_by_loops(said):
    """{beginning: (smallest id, parent's, members, children, leaves, saved bytes, ends)} of ``said``, id to turns."""
    members = defaultdict(list)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[said[conv][:depth]].append(conv)
    found = {}
    for start, convs in members.items():
        below = [other for other in members if other[: len(start)] == start]
        children = [other for other in below if len(other) == len(start) + 1]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[: len(leaf)] == leaf for o in below)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        parent = members[start[:-1]][0] if start else None
        ends = ",".join(str(c) for c in convs if len(said[c]) == len(start))
        found[start] = (len(start), convs[0], parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=str)


@pytest.mark.parametrize("short", [60, 1000])
def test_nodes_equal_plain_loops(table, monkeypatch, short):
    monkeypatch.setattr(prefixes, "SPAN", 7)
    rng = random.Random(short)
    said = {conv: tuple((rng.choice("ua"), rng.choice(["é", "no", ""])) for _ in range(rng.choice([0, 1, 2, 3, 9]))) for conv in range(40)}
    rows = [(conv, turn, role or None, text or None, "x") for conv, turns in said.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = table([(conv,) for conv in said], "conv_id long")
    nodes, ends = prefix_trie(table(rows, TURNS), ids, short)
    empty = hashlib.sha256(b"").hexdigest()
    found = nodes.join(end_digests(ends), ["depth", "prefix"], "left").na.fill(empty, "ends_sha256").drop("prefix")
    assert sorted((tuple(r) for r in found.collect()), key=str) == trie_by_loops(said)


def test_odd_conversations(table):
    nodes, ends = prefix_trie(table([], TURNS))
    assert nodes.isEmpty() and ends.isEmpty()
    rows = [(1, 5, "u", "b", ""), (1, None, "u", "a", ""), (1, 5, "u", "b", ""), (2, 0, "u", "a", ""), (None, 0, "u", "a", "")]
    nodes, ends = prefix_trie(table(rows, TURNS))
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in nodes.collect()) == [(0, 2, 1), (1, 2, 1), (2, 1, 0), (3, 1, 0)]
    assert sorted((r.conv_id, r.depth) for r in ends.collect()) == [(1, 3), (2, 1)]


def test_list_places_follow_the_links(spark):
    order = list(range(0, 900, 3))
    random.Random(2).shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "item long, next long")
    assert sorted(tuple(r) for r in list_places(links, short=20).collect()) == sorted((item, place) for place, item in enumerate(order))
