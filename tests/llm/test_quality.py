import random

import pytest

from tests.llm.samples import by_id, documents, filler
from tripframe.llm import tokens
from tripframe.llm.quality import ngram_buckets, resample
from tripframe.llm.tokens import PIECE, word_hashes


def test_junk_goes_and_unseen_good_texts_stay(spark):
    rng = random.Random(2)
    vocabulary = filler(3, 300).split()
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(20, 200))) for _ in range(300)]
    texts = [t.upper().replace(" ", "!! ") if i % 10 == 0 else t for i, t in enumerate(texts)]
    docs = documents(spark, texts + [None, ""])
    target = docs.where("doc_id % 10 != 0 and doc_id < 150")
    got = by_id(resample(docs, target))
    assert len(got) == 302 and sorted(r["rank"] for r in got.values()) == list(range(302))
    assert sum(got[i]["selected"] for i in range(0, 300, 10)) == 0
    assert sum(got[i]["selected"] for i in range(150, 300) if i % 10) >= 133
    assert resample(docs, target, rows=50).where("selected").count() == 50


def test_empty_tables(spark):
    docs = documents(spark, ["a b", None])
    assert resample(docs, docs.where("false")).where("selected").count() == 2
    assert resample(docs.where("false"), docs).count() == 0


@pytest.mark.parametrize("text", [None, "", "...", "One two, TWO", "é b", "word " * (PIECE // 4), "x" * (PIECE * 2 + 5)])
def test_words_hash_alike_wherever_they_stand(text):
    hashes = [h for words, _ in word_hashes(text) for h in words.tolist()]
    names = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    assert len(hashes) == len(names)
    assert len(set(zip(hashes, names))) == len(set(hashes)) == len(set(names))


@pytest.mark.parametrize("marks", [False, True])
@pytest.mark.parametrize("text", ["", "a, b!! c", "one two-three  four " * 9, "x" * 40, "ab " + "y" * 35 + "!" * 33 + " cd", "z" * 16 + "!q"])
def test_pieces_leave_no_trace(monkeypatch, text, marks):
    def read():
        words = list(word_hashes(text, marks=marks, stem=4))
        pairs = list(ngram_buckets(text))
        return ([h for w, _ in words for h in w.tolist()], [h for _, s in words for h in s.tolist()],
                sorted(int(h) for row in pairs for h in row))

    whole = read()
    for size in (8, 16, 31):
        monkeypatch.setattr(tokens, "PIECE", size)
        assert read() == whole
