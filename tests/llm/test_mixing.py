import pytest
from hypothesis import given, strategies as st

from tests.llm.samples import documents, filler
from tripframe.llm.mixing import block_slots, mix, schedule, stretch_starts, whole_weights


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_every_source_stays_less_than_one_block_off_its_share(blocks):
    q, done = sum(blocks), [0] * len(blocks)
    slots = list(block_slots(blocks))
    assert [slot for _, _, slot in slots] == list(range(q))
    for source, nth, slot in slots:
        assert nth == done[source]
        done[source] += 1
        assert all(abs(n - (slot + 1) * share / q) < 1 for n, share in zip(done, blocks))


@given(st.lists(st.floats(0.01, 100), min_size=1, max_size=30))
def test_whole_weights_are_near_the_given_ones(weights):
    got = whole_weights(weights, 1000)
    assert all(n >= 1 and abs(n - w / sum(weights) * 1000) <= 1 for n, w in zip(got, weights))


@pytest.mark.parametrize("weights", [None, {"src0": 3, "src1": 1}])
def test_all_rows_get_one_position(spark, weights):
    docs = documents(spark, [filler(i, 3) for i in range(200)] + [None, ""])
    rows = sorted(mix(docs, weights, block_rows=4, period=20).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(202)) and {r["doc_id"] for r in rows} == set(range(202))
    assert [r["slot"] for r in rows] == sorted(r["slot"] for r in rows)
    assert mix(docs.where("false"), weights).count() == 0


@pytest.mark.parametrize("weights", [[0.1234, 0.8766], [0.2] + [0.8 / 5000] * 5000, [1 / 3, 0.5, 1 / 6]])
def test_sources_keep_to_the_given_weights_however_long_or_many(weights):
    n, done = 20_000, [0] * len(weights)
    slots = list(block_slots(whole_weights(weights, 1 << 40), [int(n * w) for w in weights]))
    for source, _, slot in slots[:n - 2 * len(weights)]:
        done[source] += 1
        assert abs(done[0] - (slot + 1) * weights[0]) < 1.001
    assert len(slots) == sum(int(n * w) for w in weights)


def test_rows_follow_an_uneven_weight(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id < 8000, 'a', 'b') as source")
    rows = mix(docs, {"a": 0.1234, "b": 0.8766}, block_rows=1).where("source = 'a'").orderBy("position").collect()
    assert all(abs(i - r["position"] * 0.1234) < 1.001 for i, r in enumerate(rows[:7000]))


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(0, 60)), min_size=1, max_size=8), st.integers(1, 30))
def test_a_schedule_taken_up_midway_goes_on_alike(sources, length):
    blocks, sizes = map(list, zip(*sources))
    whole = list(block_slots(blocks, sizes)) if any(sizes) else []
    starts = list(stretch_starts(blocks, sizes, length)) if any(sizes) else []
    assert len(starts) == -(-len(whole) // length)
    for i, (now, done) in enumerate(starts):
        assert list(block_slots(blocks, sizes, now, done)) == whole[i * length:]


def test_tasks_work_out_the_whole_schedule_from_few_states(spark):
    blocks, sizes = whole_weights([0.1234, 0.5, 0.3766], 1 << 40), [700, 3000, 11]
    got = sorted((r.slot, r.name, r.nth) for r in schedule(spark, ["a", None, "c"], blocks, sizes, stretches=7).collect())
    assert got == [(slot, ["a", None, "c"][source], nth) for source, nth, slot in block_slots(blocks, sizes)]
