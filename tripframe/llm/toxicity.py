"""Toxic passages by maximum-scoring segments of token log-odds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.labelled import labelled_texts
from tripframe.llm.tokens import word_hashes

SIZE = 1 << 19  # counters for hashed words
SHIFT = np.uint64(64 - 19)
STEM_BYTES = 4
STEM_PRIOR = 20.0
WORD_PRIOR = 5.0
WORD_COST = 0.5
MIN_SIGNIFICANCE = 3.0  # chance reaches this in about one clean text of twenty


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first, end) in linear time.

    A segment is maximal when no longer one around it and no part of it scores
    more. Only positive scores can open a segment, so the scan steps from one
    to the next and takes what lies between from running sums.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, end
    below: list[int] = []  # the nearest earlier segment with a smaller sum before
    for at in np.flatnonzero(scores > 0).tolist():
        left, right, first = float(sums[at]), float(sums[at + 1]), at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j = below[j]
            if j < 0 or found[j][1] >= right:
                found.append((left, right, first, at + 1))
                below.append(j)
                break
            left, first = found[j][0], found[j][2]
            del found[j:], below[j:]
    return [(right - left, first, end) for left, right, first, end in found]


@dataclass
class ToxicityModel:
    """Log-odds of words, and how passages of chance and labels relate to them.

    ``toxic`` and ``total`` count words of the labelled texts by hash;
    ``stem_share`` is the toxic share of all words with a word's first letters.
    """

    toxic: np.ndarray
    total: np.ndarray
    stem_share: np.ndarray
    base_share: float
    location: float = 0.0
    scale: float = 1.0
    weight: float = 1.0
    bias: float = -30.0

    def scores(self, text: str | None) -> np.ndarray:
        """One score per word: log-odds of toxic against clean text, less a
        small cost that keeps passages compact.

        The prior of a word is a Dirichlet distribution around its stem's
        share, so an unseen form of a toxic stem counts as toxic.
        """
        parts, last = [], None
        for words, stems in word_hashes(text, stem=STEM_BYTES):
            words, stems = words >> SHIFT, stems >> SHIFT
            share = (self.toxic[words] + WORD_PRIOR * self.stem_share[stems]) / (self.total[words] + WORD_PRIOR)
            odds = np.log(share / (1 - share)) - np.log(self.base_share / (1 - self.base_share))
            odds[1:][words[1:] == words[:-1]] = 0  # a repeated word says nothing new
            if words[0] == last:
                odds[0] = 0
            last = words[-1]
            parts.append(odds - WORD_COST)
        return np.concatenate(parts) if parts else np.zeros(0)

    def passages(self, text: str | None) -> list[tuple[float, int, int]]:
        """Every significant passage as (significance, first word, end).

        Significance tells how far a score passes what chance reaches in a
        clean text of this length, in units of the extreme-value distribution.
        """
        scores = self.scores(text)
        chance = self.location + np.log(max(len(scores), 1))
        marks = [((score - chance) / self.scale, first, end) for score, first, end in segments(scores)]
        return [mark for mark in marks if mark[0] > MIN_SIGNIFICANCE]

    def evidence(self, passages: list[tuple[float, int, int]]) -> float:
        return float(np.log1p(sum(mark for mark, _, _ in passages)))

    def probability(self, passages: list[tuple[float, int, int]]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weight * self.evidence(passages) + self.bias, -30, 30))))


def _count_words(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words of toxic and of all labelled texts: rows for words, then stems."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 2 * SIZE), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                for words, stems in word_hashes(text, stem=STEM_BYTES):
                    slots = np.concatenate((words >> SHIFT, (stems >> SHIFT) + np.uint64(SIZE)))
                    np.add.at(seen[int(label)], slots, 1)
        used = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"slot": used, "clean": seen[0][used], "toxic": seen[1][used]})

    rows = (sample.mapInPandas(count, "slot long, clean long, toxic long")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    toxic, total = np.zeros(2 * SIZE), np.zeros(2 * SIZE)
    toxic[rows["slot"]] = rows["toxic"]
    total[rows["slot"]] = rows["toxic"] + rows["clean"]
    return toxic, total


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = 50_000,
        id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from about ``max_rows`` labelled texts at most.

    Word counts come from four fifths of them. The rest, unseen by the counts,
    calibrates: its clean texts give the extreme-value distribution of chance
    passages, and a logistic fit turns evidence into a probability. Without
    labels of both kinds every text scores 0.
    """
    sample = labelled_texts(docs, labels, label_col, max_rows, id_col, text_col)
    held = F.pmod(F.xxhash64(F.lit("calibrate"), "id"), F.lit(5)) == 0
    toxic, total = _count_words(sample.where(~held))
    base = toxic[:SIZE].sum() / max(total[:SIZE].sum(), 1)
    if not 0 < base < 1:
        flat = np.zeros(SIZE, np.float32)
        return ToxicityModel(flat, flat, flat + 0.5, 0.5)
    stems = (toxic[SIZE:] + STEM_PRIOR * base) / (total[SIZE:] + STEM_PRIOR)
    model = ToxicityModel(*(x.astype(np.float32) for x in (toxic[:SIZE], total[:SIZE], stems)), float(base))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [model.scores(text) for text in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "excess": [
                max((s for s, _, _ in segments(x)), default=0.0) - np.log(max(len(x), 1)) for x in scores]})

    chance = sample.where(held & (F.col("label") == 0)).mapInPandas(best, "label int, excess double").toPandas()["excess"]
    if len(chance) > 1:
        middle, high = chance.quantile(0.5), chance.quantile(0.9)
        spread = np.log(np.log(2) / -np.log(0.9))  # between these quantiles of the standard distribution
        model.scale = max(float(high - middle) / spread, 0.1)
        model.location = float(middle) + model.scale * np.log(np.log(2))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "evidence": [
                model.evidence(model.passages(text)) for text in batch["text"]]})

    seen = sample.where(held).mapInPandas(weigh, "label int, evidence double").toPandas()
    model.weight, model.bias = _logistic(seen["evidence"].to_numpy(float), seen["label"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and bias of a one-feature logistic regression, lightly held to
    a plain slope so that separable data stay finite."""
    design, start = np.column_stack((x, np.ones(len(x)))), np.array([1.0, -1.0])
    theta = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        slope = design.T @ (p - y) + 0.1 * (theta - start)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        theta = theta - np.linalg.solve(curve, slope)
    return float(theta[0]), float(theta[1])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: the id, ``score`` (0 to 1) and ``passages``,
    each toxic passage's significance, first word and end. Null and empty texts
    have no passage and get the score of a text without evidence. Other columns
    are ignored.
    """
    passage = "array<struct<significance: double, first_word: int, end_word: int>>"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"score double, passages {passage}")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.passages(text) for text in texts]
        return pd.DataFrame({"score": [shared.value.probability(x) for x in found], "passages": [
            [{"significance": mark, "first_word": first, "end_word": end} for mark, first, end in x] for x in found]})

    return docs.select(F.col(id_col), judge(F.col(text_col)).alias("judged")).select(id_col, "judged.*")
