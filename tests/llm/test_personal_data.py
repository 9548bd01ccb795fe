import re
import time

from tests.llm.samples import by_id, documents, filler
from tripframe.llm.personal_data import find_spans

# All addresses and numbers are made up or reserved for examples.
TEXTS = [
    "mail a.b@mail.example.com_c@d.example x@y", "@ a@b a@b.c. a@b.c..d", "1.2.3.4.5.6.7.8 and 1.2.3.256 007.1.1.1 99.1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 12 4111111111111111", "+1 (988) 555-2485. +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    None, "", "é😀 x@y.example 😀 10.0.0.1", "9" * 20000, "a" * 20000 + "@b.c", "1 " * 5000, "iban DE89 3704 0044 0532 0130 00 or DE88370400440532013000",
    "+" * 500, "a@b.c" * 300, filler(1, 300),
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_spans_equal_plain_patterns(spark):
    got = by_id(find_spans(documents(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        if i == 9:  # the plain e-mail pattern takes quadratic time here
            want = [(0, "email", 20004)]
        else:
            want = sorted((m.start(), list(PATTERNS).index(kind), kind, m.end()) for kind, p in PATTERNS.items()
                          for m in re.finditer(p, text or "") if valid(kind, m[0]))
            want = [(start, kind, end) for start, _, kind, end in want]
        assert [(s["start"], s["kind"], s["end"]) for s in got[i]["spans"] if s["kind"] != "iban"] == want, i


def test_account_numbers_need_their_checksum_and_context_raises_the_score(spark):
    got = by_id(find_spans(documents(spark, TEXTS)))
    ibans = [s for s in got[11]["spans"] if s["kind"] == "iban"]
    assert [(s["start"], s["end"]) for s in ibans] == [(5, 32)]
    assert ibans[0]["score"] > 0.8


def test_account_numbers_are_found_whatever_follows(spark):
    # Example numbers of the public registry; the words around them are made up.
    numbers = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    after = ["", " Please pay", " BIC COBADEFF", " 2024", " A", ", B", " DE89370400440532013000"]
    texts = [f"{before}{number}{rest}" for number in numbers for rest in after for before in ("", "Pay ", "AT12 ")]
    texts += ["DE89370400440532013001 Please", "DE893704004405320130001", "xDE89370400440532013000"]
    got = by_id(find_spans(documents(spark, texts)))
    for i, text in enumerate(texts):
        want = [(m.start(), m.end()) for n in numbers for m in re.finditer(rf"(?<!\w){n}(?!\w)", text)]
        assert [(s["start"], s["end"]) for s in got[i]["spans"] if s["kind"] == "iban"] == sorted(want), text


def test_time_grows_in_line_with_the_matches_of_one_text(spark):
    took = []
    for n in (1000, 25_000, 100_000):
        text = " ".join(f"mail u{i}@mail.example or 10.0.{i % 256}.7" for i in range(n // 2))
        docs = documents(spark, [text])
        since = time.monotonic()
        spans = find_spans(docs).first()["spans"]
        took.append(time.monotonic() - since)
        assert len(spans) == n // 2 * 2
        assert all(text[s["start"]:s["end"]].startswith("u" if s["kind"] == "email" else "10.") for s in spans)
    assert took[2] < 8 * took[1] + 2
