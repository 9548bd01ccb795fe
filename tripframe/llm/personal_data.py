"""Personal data by patterns, checksums and the words around a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pattern may only start where no longer match could, and never gives back
# what it took: this changes no match and keeps the search linear in long runs.
# Account numbers have a fixed length per country, so what follows one is never
# taken for a part of it. Only their first four characters are consumed: a
# failing match cannot hide a valid number that starts within it.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNT_HEAD = 4
_ACCOUNT = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - _ACCOUNT_HEAD}}}" for n, codes in _ACCOUNT_LENGTHS.items())
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_ACCOUNT})(?![A-Za-z0-9])).{{{_ACCOUNT_HEAD}}}",
}
KINDS = list(PATTERNS)
# What a text must contain for a pattern to match at all.
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
# Confidence of a valid match alone, and words nearby that raise it.
_ALONE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8}
_CONTEXT = {
    "email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|credit|payment",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank|konto",
}
_NEAR = 40
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return _mod97(value) == 1
    return F.lit(True)


def _earlier_sums(sizes: Column) -> Column:
    """For each entry of an array column the sum of all entries before it.

    Sums grow within blocks, and blocks are moved by the sum of those before
    them, so that no array is copied once for each of its entries.
    """
    def growing(values: Column, first: Column) -> Column:
        sums = F.aggregate(values, F.array(first), lambda done, value: F.concat(done, F.array(F.element_at(done, -1) + value)))
        return F.slice(sums, F.lit(1), F.size(values))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0).cast("long"), lambda done, value: done + value)

    starts = F.filter(F.sequence(F.lit(1), F.size(sizes) + _BLOCK, F.lit(_BLOCK)), lambda at: at <= F.size(sizes))
    blocks = F.transform(starts, lambda at: F.slice(sizes, at, _BLOCK))
    return F.flatten(F.zip_with(blocks, growing(F.transform(blocks, total), F.lit(0).cast("long")), growing))


def find_spans(docs: DataFrame, min_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card, phone and bank account numbers.

    Patterns propose spans; card numbers must pass the Luhn check, account
    numbers the mod-97 check, and the others their limits on parts or digits.
    A failing match is dropped. A valid match has a base score that a fitting
    word in the 40 characters before it, but after the match before, raises.

    Returns one row per input row: the id and ``spans``, an array of (start,
    rank, end, kind, score) in order of start and kind, in code points with the
    end exclusive. Null and empty texts have none. All work stays within a
    row, so nothing is shuffled, and grows in line with a text's matches.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"))
    none = F.expr("cast(array() as array<string>)")

    def proposed(kind: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(int(kind == "iban")))
        return F.when(F.contains("text", F.lit(_HINTS[kind])), values).otherwise(none) if kind in _HINTS else values

    def matches(kind: str) -> Column:
        """Each match with the length and the end of the text between it and the one before."""
        gaps = F.slice(F.split("text", PATTERNS[kind], -1), F.lit(1), F.size(kind))
        return F.when(F.size(kind) > 0, F.zip_with(gaps, kind, lambda gap, value: F.struct(
            F.length(gap).cast("long").alias("gap"), F.lower(F.right(gap, F.lit(_NEAR))).alias("near"), value.alias("value"))))

    def taken(kind: str) -> Column:
        """Length of each match and the text before it; of an account number only its head is taken from the text."""
        return F.transform(kind, lambda match: match["gap"] + (_ACCOUNT_HEAD if kind == "iban" else F.length(match["value"])))

    def spans(kind: str) -> Column:
        def span(pair: Column) -> Column:
            match, start = pair[kind], (pair["before"] + pair[kind]["gap"]).cast("int")
            score = F.lit(_ALONE[kind]) + F.when(match["near"].rlike(_CONTEXT[kind]), 0.1).otherwise(0.0)
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                            (start + F.length(match["value"])).alias("end"), F.lit(kind).alias("kind"), score.alias("score"))

        placed = F.arrays_zip(F.col(kind), _earlier_sums(F.col(f"{kind}_taken")).alias("before"))
        valid = F.transform(F.filter(placed, lambda pair: _valid(kind, pair[kind]["value"])), span)
        empty = F.expr("cast(array() as array<struct<start: int, rank: int, end: int, kind: string, score: double>>)")
        return F.when(F.col(kind).isNotNull(), valid).otherwise(empty)

    rows = rows.select(id_col, "text", *[proposed(kind).alias(kind) for kind in KINDS])
    rows = rows.select(id_col, *[matches(kind).alias(kind) for kind in KINDS])
    rows = rows.select(id_col, *KINDS, *[taken(kind).alias(f"{kind}_taken") for kind in KINDS])
    every = F.sort_array(F.concat(*[spans(kind) for kind in KINDS]))
    return rows.select(id_col, F.filter(every, lambda span: span["score"] >= min_score).alias("spans"))
