"""The conversation trie equals one that is built turn by turn in plain Python."""

import hashlib
import random

from taste_engine.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _trie(conversations):
    """Nodes as (conv_id, depth) -> (parent, conversations, children, leaves, saved, ids that end here)."""
    members = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = {}
    for turns in sorted(members, key=len, reverse=True):
        below = [other for other in members if len(other) == len(turns) + 1 and other[: len(turns)] == turns]
        ids, length = members[turns], len(turns[-1][1]) if turns else 0
        inner = [nodes[members[other][0], len(other)] for other in below]
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(turns))
        nodes[ids[0], len(turns)] = (
            members[turns[:-1]][0] if turns else None, len(ids), len(below), sum(n[3] for n in inner) or 1,
            (len(ids) - 1) * length + sum(n[4] for n in inner), hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )
    return nodes


def _built(spark, conversations, extra=()):
    turns = [(conv_id, place, role, text, "x") for conv_id, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame([*turns, *extra], SCHEMA), ids)
    digests = {r.node: r.digest for r in prefix_trie.list_digests(ends).collect()}
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(r.node)) for r in nodes.collect()}


def test_trie_equals_one_built_turn_by_turn(spark):
    """Made-up chats from few different turns, so that they part at any depth."""
    chance = random.Random(5)
    chats = {}
    for conv_id in range(120):
        start = chance.choice(list(chats.values()))[: chance.randrange(12)] if chats and chance.random() < 0.8 else []
        chats[conv_id * 7] = [*start, *((chance.choice(["user", "assistant"]), chance.choice(["", "yes", "no, thanks"])) for _ in range(chance.randrange(5)))]
    assert _built(spark, chats) == _trie(chats)


def test_nulls_order_and_rows_without_conversation(spark):
    rows = [(2, 1, "user", "b", None), (2, None, None, "a", None), (5, 0, "", "a", "x"), (5, 3, "user", "b", "x"), (None, 0, "user", "a", "x"), (6, 0, "", None, "x")]
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA))
    found = sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.saved_tokens) for r in nodes.collect())
    assert found == [(0, 2, 3, 2, 2), (1, 2, 2, 1, 2), (1, 6, 1, 0, 0), (2, 2, 2, 0, 1)]
    assert sorted(r.conv_id for r in ends.collect()) == [2, 5, 6]


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.collect() == [] and prefix_trie.list_digests(ends).collect() == []


def test_long_lists_are_digested_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED", 7)
    ends = spark.range(1000).selectExpr("id as conv_id", "if(id % 3 = 0, 'a', 'b') as node").repartition(5)
    expected = {name: hashlib.sha256(",".join(str(i) for i in range(1000) if (i % 3 == 0) == (name == "a")).encode()).hexdigest() for name in "ab"}
    assert {r.node: r.digest for r in prefix_trie.list_digests(ends).collect()} == expected
