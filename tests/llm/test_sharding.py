from collections import Counter

import numpy as np
from hypothesis import given, strategies as st

from tests.llm.samples import documents, filler
from tripframe.llm.sharding import accepted_moves, balanced_shards, passage_links


def deal(spark, keys, shards, **options):
    docs = documents(spark, ["x"] * len(keys))
    links = spark.createDataFrame([(i, k) for i, own in enumerate(keys) for k in own], "doc_id long, key long")
    return balanced_shards(docs, links, shards, **options).collect()


def test_shards_are_even_and_small_groups_stay_whole(spark):
    keys = [[i // 4] if i < 80 else [] for i in range(203)]
    rows = deal(spark, keys, 8)
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == 203 and max(counts.values()) - min(counts.values()) <= 1 and set(counts) == set(range(8))
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    homes = {}
    for r in rows:
        for key in keys[r["doc_id"]]:
            homes.setdefault(key, set()).add(r["shard"])
    assert sum(len(h) - 1 for h in homes.values()) <= 3


def test_a_group_larger_than_a_shard_takes_few_shards(spark):
    rows = deal(spark, [[1] if i < 70 else [i] for i in range(160)], 16)
    assert set(Counter(r["shard"] for r in rows).values()) == {10}
    assert len({r["shard"] for r in rows if r["doc_id"] < 70}) <= 8


def test_links_through_two_keys_pull_documents_together(spark):
    rows = deal(spark, [[1] if i < 5 else [1, 2] if i < 8 else [2] if i < 10 else [] for i in range(64)], 4)
    assert len({r["shard"] for r in rows if r["doc_id"] < 10}) == 1


def test_slots_follow_a_given_order_and_odd_tables_work(spark):
    rows = deal(spark, [[None], [None], [3], [3]], 2, order=["n_chars", "doc_id"])
    assert Counter(r["shard"] for r in rows) == {0: 2, 1: 2}
    assert deal(spark, [], 4) == []
    assert len(deal(spark, [[1]], 4)) == 1


def test_a_shared_passage_links_wherever_its_lines_break(spark):
    passage = filler(1, 30).split()
    texts = [f"{filler(2, 40)} {' '.join(passage)} {filler(3, 9)}", f"{filler(4, 7)}\n" + "\n".join(passage), filler(5, 90), None, ""]
    keys = {}
    for row in passage_links(documents(spark, texts)).collect():
        keys.setdefault(row["doc_id"], set()).add(row["key"])
    assert set(keys) == {0, 1, 2} and keys[0] & keys[1] and not keys[2] & (keys[0] | keys[1])


def cut_groups(rows, keys):
    homes = {}
    for row in rows:
        for key in keys[row["doc_id"]]:
            homes.setdefault(key, set()).add(row["shard"])
    return sum(len(shards) > 1 for shards in homes.values())


def test_moves_lower_the_number_of_cut_groups(spark):
    # Neighbours in a ring of groups share a document, so no order of the groups alone keeps them whole.
    keys = [[i // 5, (i // 5 + 7) % 80] if i % 5 == 0 else [i // 5] for i in range(400)]
    cuts = [cut_groups(rows := deal(spark, keys, 4, rounds=rounds), keys) for rounds in (0, 8)]
    assert set(Counter(r["shard"] for r in rows).values()) == {100}
    assert cuts[1] < 0.7 * cuts[0]


@given(st.lists(st.lists(st.integers(0, 50), min_size=4, max_size=4), min_size=4, max_size=4), st.integers(0, 40))
def test_granted_moves_fit_the_quotas(wanted, spare):
    wanted = np.array(wanted, float)
    loads = wanted.sum(axis=1)
    capacity = int(max(loads.max(), 1)) + spare
    shares = accepted_moves(wanted, loads, capacity)
    moves = shares * wanted
    assert ((0 <= shares) & (shares <= 1)).all() and (loads + moves.sum(axis=0) - moves.sum(axis=1) <= capacity + 1).all()
