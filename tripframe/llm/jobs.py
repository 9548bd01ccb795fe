"""Jobs over the tables of a folder; each returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm import (
    bpe, decontamination, exact_duplicates, licenses, mixing, personal_data, quality, sharding, simhash, toxicity, url_rules,
)
from tripframe.llm.labelled import labelled_texts
from tripframe.llm.lineage import cut
from tripframe.llm.words import short_table
from tripframe.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model learned from the labels not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("passages").alias("n_passages"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, and the text's SHA-256."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_duplicates.duplicate_groups(docs, F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate class."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    target = labelled_texts(docs, good, "quality", max_rows=50_000)
    return quality.resample(docs, target).where("selected").drop("selected")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence statements: exact phrases and all labels found."""
    found = licenses.license_spans(read_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda span: span["exact"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda span: span["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda span: span["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_spans(read_table(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def plain(kinds: list[str]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    basic = ["email", "ip", "card", "phone"]
    return found.select(
        "doc_id", *[F.size(plain([kind])).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(joined(plain(basic)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.array_max(F.col("spans.score")).alias("top_score"))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    sizes = cut(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row")))
    links = sizes.select("row", F.xxhash64("size", "text_crc32", "text_hash").alias("key"))
    return (sharding.balanced_shards(sizes, links, id_col="row", order=["doc_id"]).join(sizes, "row")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as written or with other numbers and names."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in an order that alternates their sources by target weight."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = short_table(spark, url_rules.RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with hashes of its token ids and of the text decoded from them.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    columns = bpe.TokenColumns(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = read_table(spark, tables_dir, "documents").select("doc_id", columns.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
