"""Licence statements by diagonal voting over word k-grams."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut
from tripframe.llm.words import short_table, words

GRAM = 2
# Weight of a word that must stay, beside 1 for any word; more than a template has words.
_FIXED = 1000
# Phrases whose every exact occurrence counts, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Longer or further wordings, which may differ from a template in a few words,
# but not in those in capitals: without them a text names another licence or none.
WORDINGS = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the MIT LICENSE"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("apache-2", "APACHE 2 0 LICENSE"),
    ("apache-2", "APACHE LICENSE version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-2", "GNU GENERAL public license version 2"),
    ("gpl-3", "GNU GENERAL public license version 3"),
    ("lgpl", "gnu LESSER GENERAL public license"),
    ("agpl", "gnu AFFERO GENERAL public license"),
    ("mpl-2", "MOZILLA public license version 2"),
    ("cc-by-sa", "CC BY SA"),
    ("cc-by-nd", "CC BY ND"),
    ("cc0", "CC0 1 0 universal"),
]


def _must_stay(word: str) -> bool:
    """Whether a template's word is in capitals or a number."""
    return word == word.upper()


def _templates(phrases: dict[str, str], wordings: list[tuple[str, str]]) -> list[tuple[int, bool, str, list[str]]]:
    every = [(True, *p) for p in phrases.items()] + [(False, *w) for w in wordings]
    return [(number, exact, label, text.split()) for number, (exact, label, text) in enumerate(every)]


def _template_grams(spark, templates: list[tuple[int, bool, str, list[str]]]) -> DataFrame:
    """One row per k-gram of each template, with its position."""
    rows = []
    for template, exact, _, parts in templates:
        n = len(parts) - GRAM + 1
        if n < 2:
            raise ValueError(f"template {' '.join(parts)!r} has fewer than {GRAM + 1} words")
        rows += [(template, exact, n, at, *[part.lower() for part in parts[at:at + GRAM]]) for at in range(n)]
    grams = short_table(spark, rows, "template int, exact boolean, n_grams int, gram int, t0 string, t1 string")
    return grams.withColumn("hash", F.xxhash64("t0", "t1"))


def _held(said: Column, parts: Column) -> Column:
    """The greatest total weight of ``parts`` (word, weight) that ``said`` holds in order.

    For each word of ``said`` the state has the best total that ends there.
    """
    def add(totals: Column, part: Column) -> Column:
        def longer(total: Column, at: Column) -> Column:
            before = F.coalesce(F.array_max(F.slice(totals, F.lit(1), at)), F.lit(0))
            return F.when(F.get(said, at) == part["word"], F.greatest(total, before + part["weight"])).otherwise(total)
        return F.transform(totals, longer)

    return F.coalesce(F.array_max(F.aggregate(parts, F.transform(said, lambda _: F.lit(0)), add)), F.lit(0))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, wordings: list[tuple[str, str]] = WORDINGS,
                  max_shift: int = 3, min_score: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find where texts state a licence.

    Every word pair of every text is joined by hash to the positions of the
    templates' pairs; equal words are checked in the join. A match votes for
    the diagonal "text position minus template position". A diagonal with all
    of a phrase's votes is an exact occurrence.
    For wordings, diagonals at most ``max_shift`` words apart propose a span.
    It counts if it holds, in order, ``min_score`` of the template's words or
    all but one, and all those in capitals or digits; about as many words may
    be added as may be missing. Of spans that overlap,
    the one nearest to its template stays; an exact phrase goes first.

    Returns one row per input row: the id, ``n_words`` and ``spans``, an
    array of (``first_word``, ``label``, ``exact``, ``score``) in text order;
    ``exact`` marks an occurrence of a phrase. Null and empty texts have no
    words and no spans; rows with a null or repeated id keep theirs apart. The
    templates are a short list, so they are broadcast.
    """
    spark, templates = docs.sparkSession, _templates(phrases, wordings)
    # Rows get numbers of their own, which the votes then hold for good.
    texts = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id")).alias("id"),
                        words(F.col(text_col), lower=True).alias("words"))
    pairs = (texts.select("id", "words", F.posexplode_outer("words").alias("at", "w0"))
             .select("id", "words", "at", "w0", F.get("words", F.col("at") + 1).alias("w1")))
    same = F.expr("xxhash64(w0, w1) = hash and w0 = t0 and w1 = t1")
    start = F.col("at") - F.col("gram")
    begin = F.greatest(start - max_shift, F.lit(0))
    said = F.struct(begin.alias("begin"), F.slice(
        "words", begin + 1, start + F.col("n_grams") + GRAM - 1 + max_shift - begin).alias("words"))
    # Each text's first word stays whether or not it votes, to carry the number of words.
    votes = cut(pairs.join(F.broadcast(_template_grams(spark, templates)), same, "left")
                .where("template is not null or coalesce(at, 0) = 0")
                .select("id", F.size("words").alias("n_words"), "template", "exact", "n_grams", "at", start.alias("start"),
                        F.when(~F.col("exact"), said).alias("said")))
    diagonals = (votes.where("template is not null").groupBy("id", "template", "exact", "n_grams", "start")
                 .agg(F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"), (F.max("at") + GRAM - 1).alias("last"),
                      F.max("said").alias("said")))

    labels = F.broadcast(short_table(spark, [(t, label) for t, _, label, _ in templates], "template int, label string"))
    phrases_found = diagonals.where("exact and votes = n_grams").join(labels, "template").select(
        "id", F.lit(0).alias("order"), F.lit(0.0).alias("lack"), F.lit(0).alias("extra"), F.lit(0).alias("late"), "start", "first", "last", "label")

    rows = []
    for template, exact, label, parts in templates:
        added = len(parts) - math.floor(min_score * len(parts) + 1e-9)
        needed = min(math.ceil(min_score * len(parts) - 1e-9), len(parts) - 1)
        rows += [] if exact else [(template, label, " ".join(parts), len(parts), needed, added, sum(map(_must_stay, parts)))]
    known = F.broadcast(short_table(
        spark, rows, "template int, label string, wording string, size int, needed int, added int, fixed int"))
    # A diagonal votes for the spans that begin at it or up to max_shift before it,
    # as words may have been added on either side of its own.
    reach = F.array(*[F.struct(F.lit(back).alias("back"), F.lit(width).alias("width"))
                      for width in range(max_shift + 1) for back in range(width + 1)])
    proposed = (diagonals.where("not exact").withColumn("reach", F.explode(reach))
                .groupBy("id", "template", (F.col("start") - F.col("reach.back")).alias("start"), F.col("reach.width").alias("width"))
                .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"),
                     F.max("said").alias("said"))
                .join(known, "template").where("width <= added")
                # A lacking word costs two votes at most, an added one costs one.
                .where("votes >= size - 1 - 2 * (size - needed) - width"))
    parts = F.transform(F.split("wording", " "), lambda word: F.struct(
        F.lower(word).alias("word"), F.when(word == F.upper(word), _FIXED + 1).otherwise(1).alias("weight")))
    first_word = F.greatest("start", F.lit(0))
    verified = (proposed.withColumn("said", F.slice(
                    "said.words", first_word - F.col("said.begin") + 1, F.col("start") + F.col("size") + F.col("width") - first_word))
                .withColumn("total", _held(F.col("said"), parts))
                .withColumn("held", F.col("total") % _FIXED)
                .where((F.floor(F.col("total") / _FIXED) == F.col("fixed")) & (F.col("held") >= F.col("needed")))
                .select("id", F.lit(1).alias("order"), (1 - F.col("held") / F.col("size")).alias("lack"),
                        (F.size("said") - F.col("held")).alias("extra"),
                        (F.get("said", F.lit(0)) != parts[0]["word"]).cast("int").alias("late"), first_word.alias("start"),
                        "first", "last", "label"))

    none = F.expr("cast(array() as array<struct<first_word: long, label: string, exact: boolean, score: double>>)")
    fields = ["order", "lack", "extra", "late", "start", "first", "last", "label"]
    # Spans can only rule out others of the same stretch: one in which each overlaps an earlier one.
    in_text = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(F.col("first") > F.col("reached"), 1).otherwise(0)).over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    ranked = (phrases_found.unionByName(verified).withColumn("reached", reached).withColumn("stretch", stretch)
              .groupBy("id", "stretch").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("ranked")))

    def keep(kept: Column, span: Column) -> Column:
        taken = F.exists(kept, lambda other: (other["first"] <= span["last"]) & (span["first"] <= other["last"]))
        return F.when((span["order"] == 1) & taken, kept).otherwise(F.concat(kept, F.array(span)))

    kept = F.transform(F.aggregate("ranked", F.slice("ranked", 1, 0), keep), lambda span: F.struct(
        span["start"].cast("long").alias("first_word"), span["label"].alias("label"), (span["order"] == 0).alias("exact"),
        (1 - span["lack"]).alias("score")))
    spans = ranked.select("id", kept.alias("kept")).groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("kept"))).alias("spans"))
    return (votes.groupBy("id").agg(F.max("n_words").cast("long").alias("n_words")).join(spans, "id", "left")
            .select(F.col("id.id").alias(id_col), "n_words", F.coalesce("spans", none).alias("spans")))
