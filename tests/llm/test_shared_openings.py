"""The conversation trie against a brute-force version. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from quillstream.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node_id string, path int"


def expected(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix of every conversation, with its members counted one by one."""
    members = defaultdict(set)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    out = set()
    for prefix, own in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        ends = sorted(c for c in own if len(convs[c]) == len(prefix))
        out.add((min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own),
                 sum(len(p) == len(prefix) + 1 for p in below), len(leaves),
                 sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def found(nodes, ends) -> set[tuple]:
    digests = {bytes(r["node_id"]): r["ends_sha256"] for r in trie.member_digests(ends, at_once=3).collect()}
    nobody = hashlib.sha256(b"").hexdigest()
    rows = nodes.collect()
    out = {(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
            digests.get(bytes(r["node_id"]), nobody)) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("tree_turns", [5, 100_000])
def test_equals_counting_every_prefix(spark, tree_turns):
    pick = random.Random(tree_turns)
    convs = {c: [(pick.choice("ua"), " ".join("x" * pick.randint(0, 2))) for _ in range(pick.randint(0, 5))] for c in range(150)}
    convs |= {c: [("u", "a common opening"), ("a", "and its answer")] for c in range(200, 260)}  # a hot conversation
    convs |= {c: [("u", "a common opening"), ("a", f"answer {c}")] for c in range(300, 400)}  # more children than any layout but one
    convs[500] = [("u", "again")] * 300
    rows = [(c, k, role, text, "z", 1) for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    small = {c: t for c, t in convs.items() if c != 500}
    got = found(*trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).filter("conv_id != 500"), ids.filter("conv_id != 500"), tree_turns))
    assert got == expected(small)
    deep = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, tree_turns)[0].filter("conv_id = 500")
    assert deep.count() == 300 and deep.agg({"n_leaves": "sum"}).first()[0] == 300


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, None, "u", "first"), (2, 0, "", ""), (None, 0, "u", "lost"),
            (3, 5, "u", "same"), (3, 5, "u", "same"), (4, 7, "u", "b"), (4, 7, "u", "a"), (5, 1, "u", "b"), (5, 1, "u", "a")]
    turns = spark.createDataFrame([(*r, "z", 1) for r in rows], SCHEMA)
    nodes, ends = trie.conversation_trie(turns)
    got = {(r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()}
    assert got == {(1, 0, 5), (1, 1, 2), (1, 2, 2), (3, 1, 1), (3, 2, 1), (4, 1, 2), (4, 2, 2)}
    nodes, ends = trie.conversation_trie(turns.limit(0))
    assert nodes.count() == 0 and trie.member_digests(ends).count() == 0


def test_all_node_layouts_find_their_keys():
    pick = random.Random(4)
    keys = {bytes([a, *pick.randbytes(trie.WIDTH - 1)]) * pick.randint(1, 3) for a in range(256) for _ in range(3)}
    root = trie.RadixNode(b"")
    for k, key in enumerate(pick.sample(sorted(keys), len(keys))):
        trie.insert(root, key, (k, 1, 0, True, [1] * 3))
    assert len(root.children) == 256
    rows = list(trie.tree_nodes(root))
    assert {r[0] for r in rows} == {hashlib.sha256(k[:d]).digest() for k in keys for d in range(0, len(k) + 1, trie.WIDTH)}
    assert len(rows) == len({r[0] for r in rows})
