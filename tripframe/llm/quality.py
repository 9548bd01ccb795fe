"""Selecting documents by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut, with_rank
from tripframe.llm.tokens import mix, word_hashes

BUCKET_BITS = 16
_SHIFT = np.uint64(64 - BUCKET_BITS)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's words, marks and neighbouring pairs of them."""
    last = np.zeros(0, np.uint64)
    for words, _ in word_hashes(text, marks=True):
        yield words >> _SHIFT
        words = np.concatenate((last, words))
        yield mix(words[:-1] * _PAIR + words[1:]) >> _SHIFT
        last = words[-1:]


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Count the n-grams of all rows' ``text`` by bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for buckets in ngram_buckets(text):
                    np.add.at(seen, buckets, 1)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": used, "n": seen[used]})

    rows = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS)
    counts[rows["bucket"]] = rows["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray, prior: float = 20.0) -> np.ndarray:
    """Log of how much likelier each bucket is in target than in raw text.

    The target model has a Dirichlet prior of ``prior`` n-grams per bucket
    around the raw model, so a bucket that the target sample is too small to
    show counts for little.
    """
    expected = target.sum() * raw / max(raw.sum(), 1)
    return np.log((target + prior) / (expected + prior))


def importance(docs: DataFrame, ratio: np.ndarray, seed: int = 0,
               id_col: str = "doc_id", text_col: str = "text", draw_col: str | None = None) -> DataFrame:
    """Each document's log importance weight and its Gumbel-perturbed key.

    The noise depends on ``draw_col`` (by default the id) and ``seed`` only, so a
    repeated task draws it again. Null and empty texts weigh 0; rows with equal ids share their noise.
    """
    table = docs.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(sum(table.value[b].sum(dtype=np.float64) for b in ngram_buckets(text)))
                          for text in texts], dtype="float64")

    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(draw_col or id_col)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return (docs.select(F.col(id_col), weigh(F.col(text_col)).alias("log_weight"), draw.alias("draw"))
            .select(id_col, "log_weight", (F.col("log_weight") - F.log(-F.log("draw"))).alias("key")))


def resample(docs: DataFrame, target: DataFrame, rows: int | None = None, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", draw_col: str | None = None) -> DataFrame:
    """Draw documents without replacement, likelier the more they resemble ``target``.

    ``target`` has a ``text`` column of wanted texts. The weight of a document is the
    ratio of two bag-of-n-gram models, one of the target and one of all of
    ``docs``; the ``rows`` largest Gumbel keys are the sample. By default it is
    as large as the number of documents at least as likely under the target
    model as under the raw one, so junk goes and the rest stays.

    Returns every row's id, ``log_weight``, ``rank`` from 0 by key, and
    ``selected``. An empty target weighs all documents alike. Other columns
    are ignored.
    """
    raw = ngram_counts(docs.select(F.col(text_col).alias("text")))
    scored = cut(importance(docs, log_ratio(ngram_counts(target), raw), seed, id_col, text_col, draw_col))
    if rows is None:
        rows = scored.where("log_weight >= 0").count()
    ranked = with_rank(scored, F.lit(0), [F.desc("key"), F.col(id_col)], "rank")
    return ranked.select(id_col, "log_weight", "rank", (F.col("rank") < rows).alias("selected"))
