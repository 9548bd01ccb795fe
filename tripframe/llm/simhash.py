"""Near-duplicate texts by SimHash fingerprints and one-wildcard segment keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.components import components
from tripframe.llm.lineage import cut

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if
    it is set in over half of the shingles' XXH64 hashes (seed 42), repeats
    included. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[-n:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at:min(n, at + _BLOCK)].tolist(), stops[at:at + _BLOCK].tolist())
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The column form of :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def one(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return one(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs in at
    most one bit when the whole differs in ``max_bits`` at most."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row (``node``, ``print``) per distinct fingerprint; a
    node may hold several, and no pairs within it are given.
    Every segment is indexed once for each of its bits with that bit blanked,
    so two segments that differ in one bit at most share a key. Each pair comes
    out once: at the first segment that is close enough, and there at the bit
    that differs, or at the first bit if none does. The distance is checked
    inside the join, so only true pairs leave it.
    """
    segments = _segments(max_bits)
    masks = [_signed(((1 << width) - 1) << first) for first, width in segments]
    blanked = F.array(*[F.lit(_signed(masks[s] & ~(1 << bit) & (2**64 - 1)))
                        for s, (first, width) in enumerate(segments) for bit in range(first, first + width)])
    index = (prints.select("node", "print", F.posexplode(blanked).alias("bit", "mask"))
             .select("node", "print", "bit", F.col("print").bitwiseAND(F.col("mask")).alias("key")))
    a, b = index.alias("a"), index.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    at_first_bit = F.col("a.bit").isin([first for first, _ in segments])
    this_bit = F.getbit(differ, F.col("a.bit")) == 1
    earlier_far = F.lit(True)
    for s, (first, _) in enumerate(segments[1:]):
        far = F.bit_count(differ.bitwiseAND(F.lit(masks[s]))) > 1
        earlier_far = earlier_far & ((F.col("a.bit") < first) | far)
    return (a.join(b, (F.col("a.bit") == F.col("b.bit")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.node") < F.col("b.node")) & (F.bit_count(differ) <= max_bits)
                   & (at_first_bit | this_bit) & earlier_far)
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def neighbour_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints which share a neighbour.

    Two fingerprints that differ in two bits at most have a common value no
    more than one bit from either. Everything around such a value is linked to
    the smallest fingerprint there: 65 links a fingerprint at most, where
    pairs would grow with the square of a dense class.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    around = (prints.select("print", F.explode(flips).alias("flip"))
              .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("centre")))
    least = F.min("print").over(Window.partitionBy("centre"))
    return around.select(F.col("print").alias("a"), least.alias("b")).where("a != b").distinct()


def print_classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """The class (``print``, ``class``) of each distinct fingerprint: all that links of ``max_bits`` or fewer bits reach.

    Dense classes come together by their shared neighbours first. Only pairs
    from different ones of these are then searched for, so few are left.
    """
    homes = prints.select("print", F.col("print").alias("node"))
    if max_bits >= 2:
        near = components(neighbour_links(prints), "a", "b").select(F.col("node").alias("print"), "component")
        homes = cut(prints.select("print").join(near, "print", "left").select("print", F.coalesce("component", "print").alias("node")))
    joined = components(close_pairs(homes, max_bits), "a", "b")
    return homes.join(joined, "node", "left").select("print", F.coalesce("component", "node").alias("class"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints link at ``max_bits`` or fewer bits.

    Returns one row per input row: the id, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id reachable over links. Equal fingerprints
    meet in one node first, so copies cost nothing in the search. Null and
    empty texts have fingerprint 0 and link like any other; a null id gets the
    component of its fingerprint. Other columns are ignored.
    """
    marks = cut(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")))
    prints = cut(marks.groupBy("print").agg(F.min("id").alias("first_id")))
    classes = cut(prints.join(print_classes(prints, max_bits), "print"))
    named = classes.join(classes.groupBy("class").agg(F.min("first_id").alias("component_id")), "class").select("print", "component_id")
    return marks.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
