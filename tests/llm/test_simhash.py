import random

import pytest
import xxhash

from tests.llm.samples import by_id, documents, filler
from tripframe.llm.components import components
from tripframe.llm.simhash import close_pairs, near_duplicates, neighbour_links, print_classes, text_fingerprint


def slow_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "É b\tC  d\u2003e f\x0bg", filler(1, 500), "x " * 300])
def test_fingerprint_equals_its_definition(text):
    assert text_fingerprint(text, 4) == slow_fingerprint(text, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 5])
def test_pairs_equal_brute_force(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, -1}
    for _ in range(12):
        start = rng.getrandbits(64)
        prints |= {start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(12)}
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints if p >= 0} | {-1})
    rows = list(enumerate(signed))
    got = [tuple(r) for r in close_pairs(spark.createDataFrame(rows, "node long, print long"), max_bits).collect()]
    want = {(i, j) for i, a in rows for j, b in rows if i < j and bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits}
    assert len(got) == len(set(got)) and set(got) == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    got = by_id(components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long"), "a", "b"), "node")
    assert {n: r["component"] for n, r in got.items()} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_near_copies_meet_and_others_do_not(spark):
    base = filler(3, 400)
    texts = [filler(1, 100), base, base + " more", None, "", base.replace(" ", "\n"), filler(2, 100)]
    got = by_id(near_duplicates(documents(spark, texts)))
    assert [got[i]["component_id"] for i in range(7)] == [0, 1, 1, 3, 3, 1, 6]
    assert near_duplicates(documents(spark, [])).count() == 0


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def slow_classes(prints, max_bits):
    """Smallest fingerprint reachable from each, by trying all pairs."""
    home = {p: p for p in prints}

    def top(p):
        while home[p] != p:
            p = home[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits:
                low, high = sorted((top(a), top(b)))
                home[high] = low
    return {p: top(p) for p in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 6])
def test_classes_equal_brute_force(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, -1}
    for _ in range(8):
        start = rng.getrandbits(64)
        prints |= {signed(start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9)))) for _ in range(25)}
    got = print_classes(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits).collect()
    found, want = {}, {}
    for row in got:
        found.setdefault(row["class"], set()).add(row["print"])
    for p, home in slow_classes(sorted(prints), max_bits).items():
        want.setdefault(home, set()).add(p)
    assert len(got) == len(prints) and sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_a_dense_class_has_few_links(spark):
    rng = random.Random(5)
    start, n = rng.getrandbits(64), 10_000
    prints = set()
    while len(prints) < n:
        prints.add(signed(start ^ sum(1 << b for b in rng.sample(range(64), 3))))
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    assert neighbour_links(table).count() <= 65 * n
    assert print_classes(table, 4).select("class").distinct().count() == 1
