"""From raw documents to training shards in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the one
before it kept, and returns the documents it keeps with all their columns; the
last one adds each document's ``shard`` and ``slot``. ``tables_dir`` holds the
``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import session
from tripframe.llm import decontamination, mixing, quality, sharding, simhash
from tripframe.llm.labelled import labelled_texts
from tripframe.llm.lineage import cut
from tripframe.sources.tables import read_table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with ``_row``, their file and place in it, as ids may be
    missing or repeated. Documents that are in no file are written down first."""
    if docs.inputFiles():
        return docs.withColumn("_row", F.struct("_metadata.file_path", "_metadata.row_index"))
    return cut(docs.withColumn("_row", F.struct(F.lit("").alias("file_path"), F.monotonically_increasing_id().alias("row_index"))))


def _without(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose ``_row`` is not among ``rows``."""
    return keyed.join(rows.select("_row").distinct(), "_row", "left_anti").drop("_row")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that importance resampling towards good texts rejects."""
    keyed = _with_row_key(docs)
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    target = labelled_texts(docs, good, "quality", max_rows=50_000)
    return _without(keyed, quality.resample(keyed, target, id_col="_row", draw_col="doc_id").where(~F.col("selected")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, or the first if ids tie or are missing."""
    keyed = _with_row_key(docs)
    ranked = keyed.select(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row").alias("rank"), "text")
    groups = simhash.near_duplicates(ranked, shingle_words=4, max_bits=4, id_col="rank")
    return _without(keyed, groups.where(F.col("rank._row") != F.col("component_id._row")).select("rank._row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _with_row_key(docs)
    return _without(keyed, decontamination.find_leaks(keyed, read_table(spark, tables_dir, "benchmark"), id_col="_row"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that alternates sources by target weight.

    The written files hold the order: by file name, then by row.
    """
    keyed = _with_row_key(docs)
    places = mixing.mix(keyed, id_col="_row").select("_row", F.col("position").alias("_position"))
    return (keyed.join(places, "_row").repartitionByRange("_position").sortWithinPartitions("_position")
            .select(docs.columns))


def shard_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into 16 even shards, in the order in which they lie in their files.

    Documents that share a passage of 30 words are linked. Columns named ``shard`` or
    ``slot`` are replaced.
    """
    keyed = _with_row_key(docs)
    links = sharding.passage_links(keyed, id_col="_row")
    shards = sharding.balanced_shards(keyed, links, shards=16, id_col="_row")
    return keyed.drop("shard", "slot").join(shards, "_row").drop("_row")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is written to
    the shared folder as Parquet and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    folder = session.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
