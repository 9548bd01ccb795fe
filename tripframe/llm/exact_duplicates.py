"""Exact duplicates by composable polynomial fingerprints."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut

CHUNK_BYTES = 1 << 16
# Two primes below 2**31: a product of two residues fits 64 bits.
MODULI = (2147483647, 2147483629)
BASES = (1000003, 998244353)


def combine(left: int, right: int, right_length: int, base: int, modulus: int) -> int:
    """Fingerprint of two joined byte strings from the fingerprints of each."""
    return (left * pow(base, right_length, modulus) + right) % modulus


def _powers(base: int, modulus: int) -> np.ndarray:
    """base**(n-1) .. base**0, the weights of a chunk's bytes."""
    powers = np.ones(CHUNK_BYTES, np.uint64)
    done = 1
    while done < CHUNK_BYTES:
        powers[done:2 * done] = powers[:done] * np.uint64(pow(base, done, modulus)) % np.uint64(modulus)
        done *= 2
    return powers[::-1].copy()


def fingerprinter(moduli: tuple[int, int] = MODULI) -> Callable[[bytes], int]:
    """A function from bytes to the two residues packed in one integer.

    All full chunks are hashed in one array product; the hashes then combine
    by length-shifted arithmetic, so the cut into chunks leaves no trace.
    """
    weights = [(_powers(base, m), base, m) for base, m in zip(BASES, moduli)]

    def fingerprint(data: bytes) -> int:
        codes = np.frombuffer(data, np.uint8)
        full = len(codes) // CHUNK_BYTES
        packed = 0
        for powers, base, modulus in weights:
            total = 0
            for chunk in codes[:full * CHUNK_BYTES].reshape(full, CHUNK_BYTES):
                total = combine(total, int(np.dot(chunk, powers)) % modulus, CHUNK_BYTES, base, modulus)
            rest = codes[full * CHUNK_BYTES:]
            last = int(np.dot(rest, powers[CHUNK_BYTES - len(rest):])) % modulus
            packed = packed << 31 | combine(total, last, len(rest), base, modulus)
        return packed

    return fingerprint


def duplicate_groups(docs: DataFrame, *extra: Column, id_col: str = "doc_id", text_col: str = "text",
                     compare_bytes: int = 1 << 20, moduli: tuple[int, int] = MODULI) -> DataFrame:
    """Group documents with identical texts.

    Returns one row per input row: the id, ``keep_id`` (the group's largest
    id), ``group_size`` and ``kept``. A null text equals the empty text; rows
    that repeat an id are members of their own. ``extra`` are named columns of
    ``docs`` to return as well; others are ignored.

    Texts with equal length and fingerprint are then compared chunk by chunk:
    a group is confirmed when the smallest and the largest value of each chunk
    agree, which Spark combines before any shuffle, so a group of any size
    sends a few chunks per task. Should different texts share a fingerprint,
    those groups are split by their whole texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *extra)
    names = [name for name in texts.columns if name not in ("id", "text")]

    @F.pandas_udf("long")
    def fingerprint(column: pd.Series) -> pd.Series:
        one = fingerprinter(moduli)
        return pd.Series([one(text.encode("utf-8", "replace")) for text in column], dtype="int64")

    marks = cut(texts.select("id", F.octet_length("text").alias("n_bytes"), fingerprint("text").alias("mark"), *names))
    groups = marks.groupBy("n_bytes", "mark").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    shared = groups.where("group_size > 1").select("n_bytes", "mark")
    suspects = marks.join(shared, ["n_bytes", "mark"]).select("id", "n_bytes", "mark").distinct()

    last = F.greatest(F.col("n_bytes") - 1, F.lit(0))
    chunks = (texts.join(suspects, "id")
              .select("n_bytes", "mark", F.col("text").cast("binary").alias("raw"),
                      F.explode(F.sequence(F.lit(0), F.floor(last / compare_bytes).cast("int"))).alias("part"))
              .select("n_bytes", "mark", "part",
                      F.substring("raw", F.col("part") * compare_bytes + 1, F.lit(compare_bytes)).alias("chunk")))
    clashes = cut(chunks.groupBy("n_bytes", "mark", "part")
                  .agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
                  .where("least != most").select("n_bytes", "mark").distinct())

    columns = [F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), *names]
    if clashes.isEmpty():
        return marks.join(groups, ["n_bytes", "mark"]).select(*columns)
    sound = marks.join(clashes, ["n_bytes", "mark"], "left_anti").join(groups, ["n_bytes", "mark"]).select(*columns)
    split = (texts.withColumns({"n_bytes": F.octet_length("text"), "mark": fingerprint("text")})
             .join(F.broadcast(clashes), ["n_bytes", "mark"]))
    by_text = split.groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return sound.unionByName(split.join(by_text, "text").select(*columns))
