"""The corpus stages in a row on a small corpus made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, filler
from tripframe.llm import jobs


def test_stages_keep_clean_documents_and_shard_them_evenly(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = filler(3, 500).split()
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 200))) for _ in range(240)]
    junk, item = set(range(0, 240, 12)), " ".join(rng.choice(vocabulary) for _ in range(20))
    texts = [t.upper().replace(" ", "!! ") if i in junk else t for i, t in enumerate(texts)]
    texts[5] = f"{texts[5]} {item}"
    texts += [texts[1], texts[2], None, ""]
    docs = documents(spark, texts).selectExpr("*", "1 as shard", "'x' as fingerprint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i not in junk)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r["doc_id"] for r in rows]
    assert len(ids) == len(set(ids)) and not junk & set(ids) and not {5, 240, 241} & set(ids)
    assert len(set(range(240)) - junk - {5} - set(ids)) <= 5
    sizes = [sum(r["shard"] == s for r in rows) for s in range(16)]
    assert max(sizes) - min(sizes) <= 1 and {r["fingerprint"] for r in rows} == {"x"}


def test_stages_run_on_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_missing_and_repeated_ids_keep_every_row(spark, tmp_path):
    texts = [filler(i, 40) for i in range(60)]
    docs = documents(spark, texts).withColumn("doc_id", F.expr("case when doc_id < 10 then null when doc_id < 20 then 7 else doc_id end"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for table in (docs, spark.read.parquet(f"{tmp_path}/documents.parquet")):
        for stage in (corpus_pipeline.mix_sources, corpus_pipeline.shard_documents):
            assert sorted(row["text"] for row in stage(spark, table, str(tmp_path)).collect()) == sorted(texts)
    for job in (jobs.exact_duplicate_groups, jobs.even_shards):
        ids = [row["doc_id"] for row in job(spark, str(tmp_path)).collect()]
        assert len(ids) == 60 and ids.count(None) == 10 and ids.count(7) == 10


def test_stages_judge_rows_without_or_with_repeated_ids_one_by_one(spark, tmp_path):
    item, texts = filler(99, 20), [filler(i, 40) for i in range(8)]
    rows = [(None, texts[0]), (None, texts[0]), (None, f"{texts[1]} {item}"), (None, texts[2]),
            (7, texts[3]), (7, texts[3]), (7, f"{texts[4]} {item}"), (7, texts[5]), (3, texts[6]), (5, texts[6]), (9, None), (9, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    def left(stage):
        return sorted(stage(spark, docs, str(tmp_path)).select("doc_id", "text").collect(), key=str)

    every = sorted(docs.collect(), key=str)
    assert left(corpus_pipeline.keep_good_texts) == every
    clean = [row for row in every if item not in (row["text"] or "")]
    assert left(corpus_pipeline.drop_benchmark_leaks) == clean
    unique = [(r["doc_id"], r["text"] or "") for r in left(corpus_pipeline.drop_near_duplicates)]
    assert sorted(text for _, text in unique) == sorted({text or "" for _, text in rows}) and (3, texts[6]) in unique
