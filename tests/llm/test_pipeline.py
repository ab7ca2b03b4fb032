"""The corpus pipeline from end to end, on odd tables, and near duplicates among long texts."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoreledger.llm import language, shingle_join

# Columns that stages make for themselves, here as made-up columns of the documents.
CLASHES = ["found", "_found", "known", "picked", "n_words", "bad", "row", "document", "size", "weight", "_word", "id", "node"]


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_long_texts_link_exactly_when_similar(spark):
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(4000)]
    passage = draw.choices(vocabulary, k=900)  # shared by many texts, so its shingles are frequent
    texts = []
    for i in range(40):
        text = draw.choices(vocabulary, k=draw.choice([300, 1200, 4000]))
        text = passage + text if i % 2 else text
        texts.append(text)
        for changed in (1, 2, 3, 4):
            # Up to about a fifth of the shingles differ; some copies also gain a passage at their end.
            copy = [w if draw.random() > 0.008 * changed else "new" for w in text]
            texts.append(copy + draw.choices(vocabulary, k=len(text) // 8 * (changed % 2)))
    texts = [" ".join(t) for t in texts]
    sets = [shingles(t) for t in texts]
    lowest = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and lowest[a] != lowest[b]:
            old, new = max(lowest[a], lowest[b]), min(lowest[a], lowest[b])
            lowest = [new if x == old else x for x in lowest]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(6)
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == lowest
    assert 1 < len(set(lowest)) < len(texts)


def test_a_model_of_nothing_rejects_everything(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, None, "en")], "doc_id bigint, text string, lang string")
    found = docs.select(language.identify("text", language.fit(docs)).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0, True)] * 2


@pytest.mark.parametrize("stage", ["language", "near duplicates", "tokens"])
def test_texts_reach_python_in_small_batches(spark, stage):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    text = F.repeat(F.lit("some words "), 1000)
    docs = spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    dict(corpus_pipeline.STAGES)[stage](spark, docs, "")

    def measured(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    rows = [r["rows"] for r in docs.select("text").mapInArrow(measured, "rows bigint").collect()]
    assert sum(rows) == 1000 and max(rows) * 11_000 < 3_000_000


@pytest.mark.parametrize("rows", ["none", "all"])
def test_pipeline_runs_on_odd_tables(spark, data_root, tmp_path, rows):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/odd/labels.parquet")
    if rows == "none":
        docs, labels = docs.limit(0), labels.limit(0)
    docs.select("*", *[F.lit("clash").alias(c) for c in CLASHES]).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == ["doc_id", "source", "ids", "n_tokens"]
    found = kept.collect()
    assert bool(found) == (rows == "all")
    assert all(r["n_tokens"] == len(r["ids"]) for r in found)
