import itertools
import random

import numpy as np
from hypothesis import given, strategies as st

from tests.llm.samples import by_id, documents, filler
from tripframe.llm import tokens
from tripframe.llm.toxicity import SIZE, ToxicityModel, fit, score, segments


def all_maximal(scores):
    """Take the best segment, then do the same on both sides of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    first, end = -best[2], -best[2] - best[1]
    right = [(s, a + end, b + end) for s, a, b in all_maximal(scores[end:])]
    return all_maximal(scores[:first]) + [(best[0], first, end)] + right


@given(st.lists(st.integers(-6, 6).filter(bool), max_size=14))
def test_segments_equal_brute_force(scores):
    # Fractions that differ for each place leave no ties between segments.
    apart = [s + 2.0 ** -(i + 2) for i, s in enumerate(scores)]
    assert segments(np.array(apart)) == all_maximal(apart)


def test_scores_do_not_depend_on_the_pieces_a_text_is_read_in(monkeypatch):
    counts = np.random.default_rng(1).integers(1, 9, SIZE).astype(float)
    model = ToxicityModel(counts, counts + 5, np.full(SIZE, 0.3), 0.2)
    text = "twice twice said said said " * 5
    whole = model.scores(text)
    monkeypatch.setattr(tokens, "PIECE", 16)
    assert len(whole) == 25 and (model.scores(text) == whole).all()


def test_unseen_toxic_texts_are_told_from_clean_ones(spark):
    rng = random.Random(4)
    vocabulary = filler(7, 400).split()
    texts, toxic = [], []
    for i in range(600):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(10, 200))]
        toxic.append(int(i % 5 == 0))
        for at in range(0, len(words), 12) if toxic[-1] else []:
            words[at] = "zzkrax" + rng.choice(["", "en", "ig", "o"])  # an invented insult with endings
        texts.append(" ".join(words))
    docs = documents(spark, texts + [None, "", "word " * 50000])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 400] + [(401, None)], "doc_id long, toxic int")
    got = by_id(score(docs, fit(docs, labels)))
    assert len(got) == 603
    right = sum((got[i]["score"] >= 0.5) == bool(toxic[i]) for i in range(400, 600))
    assert right >= 196 and all(got[i]["score"] < 0.5 and not got[i]["passages"] for i in (600, 601, 602))


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r["score"] < 0.01 for r in score(docs, fit(docs, none)).collect())
    assert score(docs.where("false"), fit(docs.where("false"), none)).count() == 0
