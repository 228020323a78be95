"""The prefix trie of conversations against a plain version, over one and over many shards."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fundcast.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(turns: list[tuple], more: list[int]) -> set:
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(said[c])) for c in {*said, *more} if c is not None}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        children = sum(len(n) == len(node) + 1 for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = hashlib.sha256(",".join(map(str, sorted(c for c in convs if paths[c] == node))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, ends))
    return out


@pytest.mark.parametrize("shard_turns", [1_000_000, 3])
def test_trie_matches_plain_version(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(3)
    # made-up chat turns: few different ones, so that conversations share beginnings, copies and a hot first turn
    turns = [(c, t, pick.choice(["user", "bot"]), pick.choice(["hi", "no", "ça va", ""])) for c in range(60) for t in range(pick.randint(1, 5))]
    turns += [(c, t, "user", f"copy {t}") for c in range(100, 130) for t in range(4)] + [(c, 0, "user", f"hello {c % 5}") for c in range(130, 150)]
    turns += [(7, None, None, None), (7, None, None, None), (200, 5, None, "x" * 50_000), (None, 1, "user", "lost"), (-5, 0, "user", "copy 0")]
    got = prefix_trie.conversation_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(300,), (7,), (301,)], "conv_id long")).collect()
    want = plain_trie([t for t in turns if t[0] is not None], [300, 301])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
