import pytest
from hypothesis import given, strategies as st

from tests.llm.samples import by_id, documents, filler
from tripframe.llm.exact_duplicates import BASES, CHUNK_BYTES, MODULI, combine, duplicate_groups, fingerprinter


@given(st.binary(max_size=60), st.binary(max_size=60))
def test_fingerprints_of_parts_combine_to_that_of_the_whole(left, right):
    one = fingerprinter()
    high, low = (
        combine(one(left) >> shift & (1 << 31) - 1, one(right) >> shift & (1 << 31) - 1, len(right), base, modulus)
        for shift, base, modulus in zip((31, 0), BASES, MODULI))
    assert one(left + right) == high << 31 | low


def test_chunk_borders_leave_no_trace():
    data = bytes(range(256)) * (CHUNK_BYTES // 256 * 2) + b"tail"
    base, modulus = BASES[1], MODULI[1]
    plain = 0
    for byte in data:
        plain = (plain * base + byte) % modulus
    assert fingerprinter()(data) & (1 << 31) - 1 == plain


# Moduli this small make different texts share fingerprints, which the comparison must notice.
@pytest.mark.parametrize("moduli", [MODULI, (3, 2)])
def test_groups_equal_brute_force(spark, moduli):
    long = filler(1, 3000)
    texts = ["a", "b", "a", None, "", "A", "a ", long, long + "x", long, "é", "e\u0301"] + [filler(i % 9, 4) for i in range(40)]
    got = by_id(duplicate_groups(documents(spark, texts), compare_bytes=50, moduli=moduli))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))


def test_empty_table(spark):
    assert duplicate_groups(documents(spark, [])).count() == 0
