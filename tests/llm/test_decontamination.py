import random

from tests.llm.samples import documents, filler
from tripframe.llm.decontamination import find_leaks

ITEM = "A train leaves Berlin with 120 km to go and Anna counts 7 stops until the last station of that line in Berlin"


def leaks(spark, texts, items):
    """The leaks found, which must be the same with and without a broadcast of the benchmark."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = [{(r["doc_id"], r["item_id"]): r for r in find_leaks(documents(spark, texts), benchmark, broadcast_rows=n).collect()}
             for n in (2_000_000, 0)]
    assert found[0] == found[1]
    return found[0]


def test_copies_and_new_parameters_leak_but_mixed_up_ones_do_not(spark):
    around = filler(1, 40), filler(2, 40)
    changed = ITEM.replace("Berlin", "Madrid").replace("120", "45").replace("Anna", "Luis")
    torn = ITEM.replace("Berlin", "Madrid", 1)  # one name now stands for two
    texts = [f"{around[0]} {ITEM} {around[1]}", changed, torn, None, "", around[0], " ".join(ITEM.split()[:9]), f"{ITEM} {ITEM}"]
    got = leaks(spark, texts, [ITEM, filler(5, 30), None, "too short", ITEM])
    assert set(got) == {(d, i) for d in (0, 1, 7) for i in (0, 4)}
    assert got[0, 0]["first_word"] == 40 and got[0, 0]["n_changed"] == 0 and got[1, 0]["n_changed"] > 1


def test_whole_short_items_leak_and_empty_tables_do_not(spark):
    item = filler(9, 9)
    assert set(leaks(spark, ["x " + item, filler(8, 90)], [item])) == {(0, 0)}
    assert not leaks(spark, [], [item]) and not leaks(spark, [item], [])


def test_copies_of_items_with_few_plain_words_leak_as_written_only(spark):
    items = ["WHICH OF THESE CITIES LIES ON THE RIVER SPREE IN GERMANY", "3 4 7 11 18 29 47 76 123 199", "What is 17 times 23",
             "Anna Ben Carla David Emma Felix Greta Hugo", "Name it"]
    texts = [f"{filler(i, 20)} {item} {filler(i + 50, 20)}" for i, item in enumerate(items)]
    texts += [items[1].replace("7", "8"), "What is 17 times 24", "Anna Ben Carla David Emma Felix Greta Ida", "it Name"]
    got = leaks(spark, texts, items)
    assert set(got) == {(i, i) for i in range(5)}
    assert all(row["first_word"] == 20 and row["n_changed"] == 0 for row in got.values())


def test_different_values_may_become_the_same(spark):
    item = "a farmer has 3 apples and buys 5 more at the market before going home to bake a pie"
    changed = item.replace("3", "4").replace("5", "4")
    got = leaks(spark, [changed, filler(1, 30)], [item])
    assert set(got) == {(0, 0)} and got[0, 0]["n_changed"] == 2


def test_common_short_items_leave_documents_alone(spark):
    texts = ["Yes we can do it", *[f"{filler(i, 12)} thank you {filler(i + 100, 12)}" for i in range(40)], "Name it now"]
    assert set(leaks(spark, texts, ["Yes", "Thank you", "thank you", "Name it"])) == {(41, 3)}


def test_leaks_equal_a_search_for_shared_words(spark):
    rng = random.Random(3)
    items = [filler(i, rng.randint(8, 40)) for i in range(12)]
    texts, want = [], set()
    for doc in range(60):
        parts = [filler(1000 + doc, 30)]
        for item in rng.sample(range(12), rng.randint(0, 2)):
            held = items[item].split()
            first = rng.randint(0, len(held) // 2)
            held = held[first:first + rng.randint(8, 40)]
            parts += [" ".join(held), filler(2000 + 50 * doc + item, 15)]
            if len(held) >= min(13, len(items[item].split())):
                want.add((doc, item))
        texts.append(" ".join(parts))
    assert set(leaks(spark, texts, items)) == want


def shuffled_bytes(plan) -> int:
    """Bytes that the exchanges of an executed plan have written."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    own = plan.metrics().get("dataSize").get().value() if name == "Exchange" else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_shuffles_grow_in_line_with_a_text(spark):
    item, sizes = filler(1, 30), []
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for n in (2000, 4000, 8000):
            found = find_leaks(documents(spark, [f"{filler(2, n)} {item}"]), benchmark, broadcast_rows=0)
            assert len(found.collect()) == 1
            sizes.append(shuffled_bytes(found._jdf.queryExecution().executedPlan()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert 0 < sizes[1] < 2.5 * sizes[0] and sizes[2] < 2.5 * sizes[1] and sizes[2] < 300 * 8000
