"""The prefix trie, compared with one built turn by turn from small conversations made up here."""

import hashlib
import zlib
from itertools import product

import numpy as np
import pytest

from shopharvest.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string, key string"


def plain_trie(sequences):
    """Node rows by the definition: the members of every distinct beginning."""
    members = {}
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(sequences[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(not any(m[:-1] == n and m for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def made_up_rows():
    rng = np.random.default_rng(4)
    rows = []
    for conv in [*range(0, 60), *range(100, 140), *range(205, 230)]:
        for turn in range(int(rng.integers(1, 8))):
            rows.append((conv, turn or None, ["user", None][turn % 2], [None, "a", "é😀", "long text"][int(rng.integers(4))], "x", "y"))
    rows += [(conv, t, "user", "same", "x", "y") for conv in range(300, 340) for t in range(3)]
    return [*rows, *rows[:1], (None, 1, "user", "left out", "x", "y")]


def expected_sequences(rows):
    own = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(role, text) for _, _, role, text in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in own}
    return {c: own.get(c - c % 100, [])[: taken[c]] + turns[taken[c] :] for c, turns in own.items()}


@pytest.mark.parametrize("turns_a_partition", [3, 25, 10_000])
def test_trie_equals_one_built_by_definition(spark, monkeypatch, turns_a_partition):
    monkeypatch.setattr(prefixes, "PARTITION_TURNS", turns_a_partition)
    rows = made_up_rows()
    conversations = prefixes.share_openings(prefixes.conversation_turns(spark.createDataFrame(rows, SCHEMA)))
    got = [tuple(r) for r in prefixes.prefix_trie(conversations).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(expected_sequences(rows))


def test_no_conversations_have_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefixes.prefix_trie(prefixes.share_openings(prefixes.conversation_turns(none))).count() == 0


def test_merging_neighbours_finds_every_chain_once():
    for shared in product(range(3), repeat=4):
        chains = prefixes._merge_neighbours(np.array(shared), np.array([2] * 5), np.arange(5))
        spread = [(a, b, d) for a, b, low, high, *_ in chains for d in range(low, high + 1)]
        assert len(spread) == len(set(spread))
        assert sum(b - a + 1 for a, b, _ in spread) == 5 * 3
