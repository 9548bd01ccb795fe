import random

import numpy as np
import pytest

from tests.llm.samples import by_id, documents, filler
from tripframe.llm.periodic_runs import SuffixTree, find_runs, periodic_runs


def slow_runs(words, min_length):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            size = at + period - start
            stretch = words[start:start + size]
            if size >= max(min_length, 2 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append([start, size, period])
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("kinds", [1, 2, 3, 6])
@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_brute_force(kinds, min_length):
    rng = random.Random(kinds)
    for _ in range(300):
        words = [rng.randrange(kinds) for _ in range(rng.randint(1, 50))]
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = words[:start] + [words[(start + i % period) % len(words)] for i in range(len(words) - start)]
        assert find_runs(np.array(words), min_length).tolist() == slow_runs(words, min_length)


def test_suffixes_share_as_much_as_a_comparison_shows():
    rng = random.Random(4)
    words = [rng.randint(1, 2) for _ in range(60)]
    tree = SuffixTree(np.array(words))
    pairs = [(a, b) for a in range(60) for b in range(60) if a != b]
    got = tree.common(*np.array(pairs).T).tolist()
    assert got == [next((k for k in range(60) if words[a + k:a + k + 1] != words[b + k:b + k + 1] or a + k >= 60), 60)
                   for a, b in pairs]
    assert [int(i) for i in np.argsort(tree.place)] == sorted(range(61), key=lambda i: words[i:])


def test_whole_texts_keep_one_period_of_each_run(spark):
    line = filler(1, 5)
    texts = [None, "", "one two", " \t".join([line] * 4), filler(2, 50) + "\n" + " ".join(["no"] * 12) + " end", filler(3, 3000)]
    got = by_id(periodic_runs(documents(spark, texts + texts[3:5])))
    assert [got[i]["runs"] for i in range(3)] == [[], [], []] and got[0]["collapsed"] == "" and got[2]["collapsed"] == "one two"
    assert [tuple(run) for run in got[3]["runs"]] == [(0, 20, 5)] and got[3]["collapsed"] == line
    assert [tuple(run) for run in got[4]["runs"]] == [(50, 12, 1)] and got[4]["collapsed"] == filler(2, 50) + " no end"
    assert got[5]["runs"] == [] and got[5]["collapsed"] == texts[5]
    assert got[6]["runs"] == got[3]["runs"] and got[7]["collapsed"] == got[4]["collapsed"]
    assert periodic_runs(documents(spark, [])).count() == 0
