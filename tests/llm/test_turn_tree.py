"""The prefix tree against a plain one in dictionaries, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from keyroute.llm import turn_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string"


def plain_tree(conversations):
    members, ended, children = defaultdict(list), defaultdict(set), defaultdict(set)
    for conv, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        ended[turns].add(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, own in members.items():
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n)
        ids = ",".join(map(str, sorted(ended[node])))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                     sum(not children[n] for n in below(node)), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(5)
    turns = [("user", "hi"), ("user", "how are you?"), ("assistant", "fine, é"), (None, None), ("", "x"), ("usera", "b"), ("user", "ab")]
    rows = [(i, pick.choices(turns, [20, 5, 5, 1, 1, 1, 1], k=pick.randint(0, 6))) for i in range(700)]
    rows += [(i, [("user", "hi")] * 4) for i in range(70_000, 70_300)]  # one very common conversation over two id groups
    rows += [(i, [("user", "hi"), ("assistant", f"answer {i}")]) for i in range(131_000, 131_400)]  # one opening, many answers
    return rows + [(1000, []), (1001, None), (1002, [("user", "on and on")] * 300)]


@pytest.mark.parametrize("n_ranges", [1, 8, 50])
def test_tree_equals_a_plain_one(spark, conversations, n_ranges):
    table = spark.createDataFrame([(*c, 1, "n") for c in conversations], SCHEMA).repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", n_ranges)
    try:
        assert in_order(turn_tree.prefix_tree(table).collect()) == in_order(plain_tree(conversations))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_no_conversations_and_repeated_rows(spark):
    table = spark.createDataFrame([(7, [("user", "é")], 1, "n"), (None, [], 1, "n")], SCHEMA)
    assert turn_tree.prefix_tree(table.limit(0)).count() == 0
    end = hashlib.sha256(b"7").hexdigest()
    rows = {r.depth: r for r in turn_tree.prefix_tree(table.union(table)).collect()}
    assert tuple(rows[1]) == (7, 1, 7, 2, 0, 1, 2, end)
    assert rows[0].n_convs == 4 and rows[0].ends_sha256 == hashlib.sha256().hexdigest()


def test_radix_nodes_grow_through_all_layouts():
    root = turn_tree.RadixNode(b"")
    keys = [bytes([i]) + b"end" for i in random.Random(1).sample(range(256), 256)]
    for i, key in enumerate(keys):
        root.insert(key, i)
        assert all(root.find(k[0]).entry == j for j, k in enumerate(keys[:i + 1]))
