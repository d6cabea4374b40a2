"""The prefix trie of conversations against plain Python, in one range and in many."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewire.llm.conversation_trie import TernaryTree, conversation_trie, middle_first

SCHEMA = "conv_id long, turn int, role string, text string, words string, path string, key string"


def by_hand(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = set()
    for node, convs_here in members.items():
        subtrie = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        found.add((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here),
                   sum(len(n) == len(node) + 1 for n in subtrie),
                   sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in subtrie) for n in subtrie),
                   sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtrie if n),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def invented() -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations from few different turns: a third of them the same, one very long, some empty."""
    rng = random.Random(4)
    convs = {i: [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "a b", " c  d\te "])) for _ in range(rng.randrange(5))]
             for i in range(0, 120, 2)}
    convs |= {i: [("user", "a"), ("assistant", "a b")] for i in range(1, 60, 2)}
    return convs | {500: [("user", str(k % 3)) for k in range(40)], 501: [("user", str(k % 3)) for k in range(39)]}


@pytest.mark.parametrize("in_range", [7, 20_000])
def test_trie_equals_comparison_of_all_prefixes(spark, in_range):
    convs = invented()
    rows = [(c, k, role, text, "?", "?", "?") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "?", "?", "?"))
    random.Random(1).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in [*convs, 1, None]], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), everyone, in_range).collect()
    expected = by_hand(convs)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, "user", "first", *"???"), (1, 0, None, None, *"???"), (1, 1, "user", "x", *"???"), (1, 1, "user", "x", *"???"),
            (2, 5, "user", "first", *"???"), (2, 6, "", "", *"???")]
    turns = spark.createDataFrame(rows, SCHEMA)
    convs = {1: [("user", "first"), ("", ""), ("user", "x"), ("user", "x")], 2: [("user", "first"), ("", "")]}
    assert set(map(tuple, conversation_trie(turns).collect())) == by_hand(convs)
    assert conversation_trie(turns.limit(0)).isEmpty()
    assert [tuple(r)[:4] for r in conversation_trie(turns.limit(0), turns.select("conv_id")).collect()] == [(1, 0, None, 2)]


def test_role_and_text_stay_apart(spark):
    rows = [(1, 1, "a b", "c", *"???"), (2, 1, "a", "b c", *"???")]
    assert conversation_trie(spark.createDataFrame(rows, SCHEMA)).where("depth = 1").count() == 2


def test_middle_first_keeps_the_tree_flat():
    assert sorted(middle_first(100)) == list(range(100))
    tree, steps = TernaryTree(), 0
    for k in middle_first(1023):
        tree.insert([k])
    node = tree.following[0]
    while node >= 0:
        node, steps = tree.larger[node], steps + 1
    assert steps == 10
