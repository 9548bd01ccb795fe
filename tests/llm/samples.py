"""Small documents made up for the tests, with odd ones among them."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def filler(seed: int, n: int) -> str:
    """``n`` invented words that differ from seed to seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdefgilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """A documents table of the given texts, ids from 0; some other columns are null."""
    rows = [(i, text, None if i % 3 else "en", None if i % 5 == 0 else f"src{i % 2}", len(text or ""))
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
