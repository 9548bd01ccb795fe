"""Benchmark questions in a corpus, also with other numbers and names."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut
from tripframe.llm.words import words

# Units that become a placeholder when they follow a number.
UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "ms", "min", "h", "hours", "minutes", "seconds", "days",
         "weeks", "months", "years", "dollars", "euros", "cents", "percent", "miles", "feet", "inches", "meters", "pounds"]
WINDOW = 8
_PLACEHOLDERS = ["<number>", "<name>", "<unit>"]


def template(tokens: Column) -> Column:
    """Replace numbers, capitalised words and units after numbers by typed
    placeholders. In byte order digits come before capitals, and those before
    small letters, so two comparisons tell the types apart."""

    def typed(word: Column, at: Column) -> Column:
        after_number = F.get(tokens, at - 1) < ":"
        return (F.when(word < ":", "<number>").when(word < "a", "<name>")
                .when(word.isin(UNITS) & (at > 0) & after_number, "<unit>").otherwise(word))

    return F.transform(tokens, typed)


def _spread(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per word of a text, with its place, beside the whole text and its template.

    The outer explode keeps Spark from splitting each text a second time to
    filter out empty ones.
    """
    return (table.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
            .select("id", "words", template(F.col("words")).alias("form"))
            .select("id", "words", "form", F.posexplode_outer("form").alias("at", "first")))


def _windows(table: DataFrame, id_col: str, text_col: str, min_literals: int) -> DataFrame:
    """Every window of a text: its place, length and hash, beside the whole text.

    The hash is of the window's template if that holds ``min_literals`` plain
    words, which sort after all placeholders, and else of its actual words.
    """
    form = [F.col("first"), *[F.get("form", F.col("at") + i) for i in range(1, WINDOW)]]
    literals = reduce(add, [(token >= "a").cast("int") for token in form])
    actual = [F.get("words", F.col("at") + i) for i in range(WINDOW)]
    return (_spread(table, id_col, text_col).where(F.col("at") <= F.size("words") - WINDOW)
            .select("id", "at", F.lit(WINDOW).alias("length"),
                    F.when(literals >= min_literals, F.xxhash64(*form)).otherwise(F.xxhash64(*actual)).alias("hash"),
                    "words", "form"))


def _short_windows(table: DataFrame, id_col: str, text_col: str, lengths: list[int]) -> DataFrame:
    """Every run of words of one of the given lengths, with the hash of its actual words."""
    runs = _spread(table, id_col, text_col).withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths])))
    return (runs.where(F.col("at") <= F.size("words") - F.col("length"))
            .select("id", "at", "length", F.xxhash64(F.slice("words", F.col("at") + 1, F.col("length"))).alias("hash"),
                    "words", "form"))


def _cut_out(windows: DataFrame, min_literals: int) -> DataFrame:
    """Take the windows out of their texts. ``tokens`` is what must agree: the
    template, or the actual words of a window that is ``verbatim``."""
    part = F.col("at") + 1
    literals = F.size(F.filter("form", lambda token: token >= "a"))
    return (windows.withColumns({"words": F.slice("words", part, F.col("length")), "form": F.slice("form", part, F.col("length"))})
            .withColumn("verbatim", (F.col("length") < WINDOW) | (literals < min_literals))
            .withColumn("tokens", F.when(F.col("verbatim"), F.col("words")).otherwise(F.col("form"))))


def _looked_up(windows: DataFrame, wanted: DataFrame, texts: DataFrame | None) -> DataFrame:
    """The windows whose hash is wanted, beside the words of their texts.

    A short list of hashes is broadcast, and the windows are filtered where
    the texts lie. For a long one, ``texts`` is given: then only ids, places and
    hashes are shuffled, and each text with a match is fetched once. Texts that share
    an id get each other's places, which the comparison of words then refuses.
    """
    if texts is None:
        return windows.join(F.broadcast(wanted), "hash")
    place = F.struct("at", "length", "hash")
    places = (windows.select("id", "at", "length", "hash").join(wanted, "hash")
              .groupBy(F.col("id").alias("found_id")).agg(F.collect_set(place).alias("places")))
    return (texts.join(places, F.col("id").eqNullSafe(F.col("found_id")))
            .select("id", "words", "form", F.inline("places")).select(windows.columns))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_windows: int = 6, min_literals: int = 4,
               max_short_share: float = 0.001, broadcast_rows: int = 2_000_000,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Find documents that hold a benchmark item or a re-parameterised copy.

    All windows of eight words of both sides are joined by the hash of their
    templates. Windows with fewer than ``min_literals`` plain words say too
    little for that; they, and whole items of fewer than eight words, are
    joined by the hash of their actual words, so they are found as written
    only. Within one alignment of a document and an item, each number, name or
    unit must stand for one and the same value throughout, and different ones
    may stand for different values; otherwise the alignment is dropped.
    ``min_windows`` windows (13 words in a row), or all of a shorter item,
    make a leak; so do all windows of an item that allow for changed values.

    Whole items of fewer than eight words may also be common phrases. They
    count only if ``max_short_share`` of the documents hold them at most, or no more
    than three documents. An item of one word says nothing and is never found.

    Returns one row per document and leaked item: both ids, ``first_word``
    (of the best alignment), ``n_windows`` and ``n_changed`` slots. Texts
    without words and empty tables give no row; repeated rows of either table
    are found alike. Only the hashes of the benchmark are broadcast, and only
    up to ``broadcast_rows``.
    """
    whole = (benchmark.select(F.col(item_col).alias("id"), words(F.col("text")).alias("words"))
             .where(F.size("words").between(2, WINDOW - 1))
             .select("id", F.lit(0).alias("at"), F.size("words").alias("length"), F.xxhash64("words").alias("hash"),
                     "words", template(F.col("words")).alias("form")))
    items = _cut_out(_windows(benchmark, item_col, "text", min_literals).unionByName(whole), min_literals)
    items = cut(items.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "hash", "verbatim",
                             F.col("words").alias("item_words"), F.col("tokens").alias("item_tokens")).distinct())
    sizes = items.groupBy("item").agg(
        F.countDistinct("item_at").alias("size"), F.countDistinct(F.when(~F.col("verbatim"), F.col("item_at"))).alias("free_size"))
    wanted = items.select("hash").distinct()
    texts = None if wanted.count() <= broadcast_rows else docs.select(
        F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")).withColumn("form", template(F.col("words")))
    found = _looked_up(_windows(docs, id_col, text_col, min_literals), wanted, texts)
    length = F.size("item_words").alias("length")
    lengths = [row["length"] for row in items.select(length).where(F.col("length") < WINDOW).distinct().collect()]
    if lengths:
        found = found.unionByName(_looked_up(_short_windows(docs, id_col, text_col, lengths), wanted, texts))
    # Compared token by token: from a plain equality Spark would derive a filter
    # on all windows of the corpus and take every one out of its text for it.
    same = F.forall(F.arrays_zip("tokens", "item_tokens"), lambda pair: pair["tokens"] == pair["item_tokens"])
    hits = _cut_out(found, min_literals).drop("verbatim").join(items, "hash").where(same)
    slots = F.transform(
        F.filter(F.arrays_zip("form", "item_words", "words"), lambda x: x["form"].isin(_PLACEHOLDERS)),
        lambda x: F.struct(x["item_words"].alias("was"), x["words"].alias("now")))
    aligned = (hits.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("first_word"))
               .agg(F.size(F.collect_set("item_at")).cast("long").alias("n_windows"),
                    F.size(F.collect_set(F.when(~F.col("verbatim"), F.col("item_at")))).alias("n_free"),
                    F.array_distinct(F.flatten(F.collect_set(F.when(~F.col("verbatim"), slots)))).alias("slots")))

    def enough(found: str, of: str) -> Column:
        return F.col(found) >= F.least(F.lit(min_windows), F.col(of))

    consistent = F.size(F.array_distinct("slots.was")) == F.size("slots")
    best = (aligned.where(consistent).join(sizes, "item")
            .where(enough("n_windows", "size") | (F.col("free_size") > 0) & enough("n_free", "free_size"))
            .withColumn("n_changed", F.size(F.filter("slots", lambda slot: slot["was"] != slot["now"])))
            .groupBy("id", "item").agg(F.max(F.struct("n_windows", -F.col("n_changed"), -F.col("first_word"))).alias("best")))
    if lengths:
        best = cut(best)
        short = items.where(F.size("item_words") < WINDOW).select("item").distinct()
        common = (best.join(short, "item").groupBy("item").count()
                  .where(F.col("count") > max(3, max_short_share * docs.count())).select("item"))
        best = best.join(common, "item", "left_anti")
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.col3")).alias("first_word"),
                       "best.n_windows", (-F.col("best.col2")).alias("n_changed"))
