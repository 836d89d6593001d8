"""The conversation trie against one built with plain dictionaries, also when its ranges cut through nodes."""

import hashlib
import random
import re

import pytest

from pagetables.llm import conversation_trie
from pagetables.llm.conversation_trie import with_end_digests

TURNS = "conv_id long, turn int, role string, text string, depth string, key string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def made_up_conversations():
    """Made-up chats: many equal ones, a very common first turn, one long chat, one without turns, a text of many words."""
    choose = random.Random(5)
    chats = {i: [("user", "hello there")] * (i % 3 > 0) + [("user", choose.choice("abc")) for _ in range(choose.randrange(4))] for i in range(150)}
    chats |= {i: [("user", "hello there"), ("assistant", "how can I help")] for i in range(200, 260)}
    chats |= {300: [("user", f"step {i}") for i in range(40)], 301: [("user", f"step {i}") for i in range(37)], 302: [], 303: [("", "")], 304: [("user", "word " * 50_000)]}
    return chats


@pytest.mark.parametrize("range_rows", [conversation_trie.RANGE_ROWS, 6])
def test_trie_equals_a_plain_one(spark, monkeypatch, range_rows):
    monkeypatch.setattr(conversation_trie, "RANGE_ROWS", range_rows)
    chats = made_up_conversations()
    rows = [(conv_id, turn, role or None, text or None, "x", "y") for conv_id, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", "x", "y")]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    everyone = spark.createDataFrame([(conv_id,) for conv_id in [*chats, None, 302]], "conv_id long")
    got = with_end_digests(conversation_trie.conversation_trie(turns, everyone)).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == plain_trie(chats)


def test_turns_without_a_number_come_first_and_repeated_rows_count_as_turns(spark):
    rows = [(7, 1, "user", "b"), (7, None, "user", "a"), (8, 0, "user", "a"), (8, 0, "user", "a")]
    trie = conversation_trie.conversation_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = with_end_digests(trie).select(COLUMNS).collect()
    chats = {7: [("user", "a"), ("user", "b")], 8: [("user", "a"), ("user", "a")]}
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == plain_trie(chats)


def test_empty_table_has_no_nodes(spark):
    assert with_end_digests(conversation_trie.conversation_trie(spark.createDataFrame([], TURNS))).count() == 0
