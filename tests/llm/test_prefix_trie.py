import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripframe.llm.prefix_trie import chains, insert, locate, shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def slow_prefixes(talks):
    """The same nodes from a plain dictionary of all prefixes."""
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    ends = {node: ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(node)) for node, ids in members.items()}
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


def made_up_talks(seed, n):
    """Invented turns that often start alike; some conversations are equal, some have no turn."""
    rng = random.Random(seed)
    talks = {0: [], 1: [("user", "é" * 7)] * 9}
    for conv_id in range(2, n):
        opening = talks[rng.randrange(conv_id)]
        talks[conv_id] = opening[:rng.randint(0, 9)] + [(rng.choice(["user", ""]), rng.choice(["a", "bb", ""])) for _ in range(rng.randint(0, 3))]
    return talks


def tables(spark, talks):
    turns = [(c, at, role or None, text or None) for c, turns in talks.items() for at, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(turns)
    return spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("batches", [1, 3])
def test_nodes_equal_those_of_a_plain_dictionary(spark, batches):
    talks = made_up_talks(batches, 60)
    got = shared_prefixes(*tables(spark, talks), batches=batches).collect()
    assert sorted(tuple(-1 if value is None else value for value in row) for row in got) == slow_prefixes(talks)


def test_search_finds_the_deepest_node_that_a_conversation_passes(spark):
    talks = made_up_talks(9, 50)
    rows = chains(*tables(spark, talks))
    known = {c: turns for c, turns in talks.items() if c % 2}
    trie = insert(None, rows.where("conv_id % 2 = 1").groupBy("names").agg(F.first("sizes").alias("sizes")))
    prefixes = {tuple(turns[:d]) for turns in known.values() for d in range(1, len(turns) + 1)}
    ends = {tuple(turns) for turns in known.values()}
    forks = {p for p in prefixes if sum(q[:-1] == p for q in prefixes) > 1}
    found = {row["conv_id"]: row["low"] for row in locate(rows, trie, 20).collect()}
    assert found == {c: max((d for d in range(1, len(t) + 1) if tuple(t[:d]) in ends | forks), default=0) for c, t in talks.items()}


def test_null_turns_come_first_and_empty_tables_give_the_root(spark):
    turns = spark.createDataFrame([(1, 5, "user", "second"), (1, None, "user", "first"), (2, 1, "user", "first"), (None, 1, None, None)], SCHEMA)
    got = shared_prefixes(turns, turns.withColumn("text", F.lit(0)))
    assert {(r["depth"], r["conv_id"], r["n_convs"], r["saved_tokens"]) for r in got.collect()} == {
        (0, 1, 3, 5), (1, 1, 2, 5), (2, 1, 1, 0), (1, None, 1, 0)}
    nothing = shared_prefixes(turns.limit(0), turns.limit(0)).collect()
    assert [(r["depth"], r["conv_id"], r["n_convs"]) for r in nothing] == [(0, None, 0)]
