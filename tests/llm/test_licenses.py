import re
import time

from tests.llm.samples import by_id, documents, filler
from tripframe.llm.licenses import PHRASES, WORDINGS, license_spans

TEXTS = [
    "Released under the MIT License.", "under the mit license under the mit license", "Apache License, Version 2.0; CC BY-NC 4.0",
    None, "", "cc", filler(1, 50) + " under\nthe-MIT_license " + filler(2, 50), "under the the mit license",
    "GNU General Public License, version 3", "permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software",
    "redistribution of general public news", "é cc by nc é",
]


def test_exact_phrases_equal_brute_force(spark):
    found = by_id(license_spans(documents(spark, TEXTS)))
    assert len(found) == len(TEXTS)
    want = set()
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert found[i]["n_words"] == len(words)
        for label, phrase in PHRASES.items():
            parts = phrase.split()
            want |= {(i, label, at) for at in range(len(words)) if words[at:at + len(parts)] == parts}
    assert {(i, s["label"], s["first_word"]) for i, row in found.items() for s in row["spans"] if s["exact"]} == want


def test_wordings_with_a_word_too_many_are_found(spark):
    found = by_id(license_spans(documents(spark, TEXTS)))
    labels = {i: {span["label"] for span in row["spans"]} for i, row in found.items()}
    assert all(0 <= span["score"] <= 1 for row in found.values() for span in row["spans"])
    assert labels[8] == {"gpl-3"} and labels[9] == {"mit"} and labels[7] == {"mit"}
    assert not any(labels[i] for i in (3, 4, 5, 10))
    assert license_spans(documents(spark, [])).count() == 0


def test_one_changed_missing_or_added_word_counts_for_every_wording(spark):
    texts, want = [], []
    for label, wording in WORDINGS:
        parts = wording.split()
        free = [i for i, part in enumerate(parts) if part != part.upper()]
        edits = [parts[:i] + ["zzz"] + parts[i:] for i in range(1, len(parts))]
        edits += [parts[:i] + new + parts[i + 1:] for i in free for new in ([], ["zzz"])]
        texts += [f"{filler(1, 5)} {' '.join(edit)} {filler(2, 5)}" for edit in edits]
        want += [label] * len(edits)
    found = by_id(license_spans(documents(spark, texts)))
    wrong = [(text, found[i]["spans"]) for i, text in enumerate(texts) if {s["label"] for s in found[i]["spans"]} != {want[i]}]
    assert not wrong


def test_names_of_other_licences_do_not_count(spark):
    texts = ["GNU General Public License, either version 3", "GNU Lesser General Public License version 3", "CC BY-NC-SA",
             "GNU General Public License version 4", "cc by sa cc by sa", "the mit professor", "GNU Affero General Public License version 3"]
    found = by_id(license_spans(documents(spark, texts)))
    assert [[s["label"] for s in found[i]["spans"]] for i in range(len(texts))] == [
        ["gpl-3"], ["lgpl"], ["cc-by-nc"], [], ["cc-by-sa"] * 2, [], ["agpl"]]


def test_rows_that_share_an_id_keep_their_own_spans(spark):
    docs = documents(spark, ["cc by nc"] * 4 + ["x"]).selectExpr("if(doc_id < 2, null, 7) as doc_id", "text")
    rows = license_spans(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], len(r["spans"])) for r in rows) == [(0, 3, 1)] * 2 + [(7, 1, 0)] + [(7, 3, 1)] * 2


def test_time_grows_in_line_with_the_statements_of_one_text(spark):
    took = []
    for n in (500, 10_000, 40_000):
        since = time.monotonic()
        spans = license_spans(documents(spark, ["cc by sa or CC BY NC and " * (n // 2)])).first()["spans"]
        took.append(time.monotonic() - since)
        assert [s["first_word"] for s in spans] == [at for i in range(n // 2) for at in (8 * i, 8 * i + 4)]
    assert took[2] < 8 * took[1] + 2
